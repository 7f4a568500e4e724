"""Tokens: string encodings of JSON member values that preserve their type and number format.

=====================  =========================================
member                 token
=====================  =========================================
missing                empty string
string                 ``"`` followed by the unescaped content
number, boolean, null  the original literal
array, object          a string that starts with ``[`` or ``{``
=====================  =========================================

These functions take and return Spark SQL expression strings. A decoder consists of hundreds of
small expressions, and building them through the ``Column`` API would add a second to every job.
"""

NUMBER = r"-?(?:[1-9]\d*|0)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def is_present(token: str) -> str:
    """Check whether the key exists, even if its value is null."""
    return f"({token} != '')"


def is_string(token: str) -> str:
    """Check whether the token represents a JSON string."""
    return f"""startswith({token}, '"')"""


def is_bare_number(token: str) -> str:
    """Check whether the token represents a JSON number, which starts with a minus sign or digit."""
    return f"({token} >= '-' AND {token} < ':')"


def json_type(token: str) -> str:
    """Return the token's JSON type, or null if the key is missing.

    The type is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    return f"""CASE
        WHEN {is_string(token)} THEN 'string'
        WHEN {is_bare_number(token)} THEN 'number'
        WHEN startswith({token}, 'null') THEN 'null'
        WHEN startswith({token}, '[') THEN 'array'
        WHEN startswith({token}, '{{') THEN 'object'
        WHEN {is_present(token)} THEN 'boolean' END"""


def scalar_text(token: str) -> str:
    """Return a string's content or the original number or boolean literal; otherwise null."""
    return f"""CASE
        WHEN {is_string(token)} THEN substr({token}, 2)
        WHEN {is_bare_number(token)} OR {token} IN ('true', 'false') THEN {token} END"""


def number_text(token: str) -> str:
    """Return the numeric literal from a JSON number or a strictly numeric string; otherwise null."""
    return rf"""CASE
        WHEN {is_bare_number(token)} THEN {token}
        WHEN {is_string(token)} AND {token} RLIKE r'\A"{NUMBER}\z'
        THEN substr({token}, 2) END"""
