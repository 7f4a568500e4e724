"""Strict parsing of JSON objects into tokens, using only Spark built-in functions.

``from_json`` alone is too permissive for a feed audit. It ignores text after the first value,
normalizes numbers (``1.50`` to ``1.5``) and cannot distinguish null from a missing key or ``"7"``
from ``7``. It is also unnecessarily slow for most messages. Each input uses the first applicable
strategy, and all three yield the same tokens (see :mod:`tickpane.functions.json_tokens`):

1. A message matching the producer's expected :class:`KeyLayout` is split on commas.
2. Any other *flat* object is searched for each key. Flat means no nesting, no whitespace between
   tokens and no JSON punctuation inside strings.
3. Everything else falls back to ``from_json``, with a wrapper that enforces strict parsing.

Two limits of that parser are not configurable from Spark. A key longer than 50,000 characters
makes the input count as malformed, unless the object is flat. So does nesting deeper than 1,000
levels in a value returned as text: in a requested member, or anywhere for :func:`is_json`.
"""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from tickpane.functions.json_tokens import NUMBER, is_string, json_type

_PLAIN_STRING = r'"[^"\\,:{}\x00-\x1F]+"'
_FLAT_MEMBER = rf'"\w+":(?:{_PLAIN_STRING}|{NUMBER}|true|false|null)'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SPACE = r"[ \t\r\n]*+"
# Group 1 captures through the colon of the next scalar member; its value is group 2 or group 3.
# Anchoring each match at the end of the previous one prevents matches inside string literals.
_NEXT_SCALAR_MEMBER = (
    rf'\G((?:[^":]++|"{_STRING_BODY}"|:(?={_SPACE}[\[{{]))*+:){_SPACE}'
    rf'(?:({NUMBER}|true|false|null)|"({_STRING_BODY})")'
)

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxNumLen', '2147483647',
    'maxStringLen', '2147483647',
    'maxNestingDepth', '2147483647',
    'columnNameOfCorruptRecord', 'error')"""
# Randomized so that a payload cannot spoof the wrapper used to parse it.
_SENTINEL = "fence_" + secrets.token_hex(8)


@dataclass(frozen=True)
class KeyLayout:
    """The keys of a flat object, in the order a producer usually writes them."""

    strings: tuple[str, ...]
    numbers: tuple[str, ...]
    optional_numbers: tuple[str, ...]

    def matches(self, text: str) -> str:
        """Check whether the text matches this layout exactly. False for null."""
        required_patterns = [f'"{key}":{_PLAIN_STRING}' for key in self.strings]
        required_patterns += [f'"{key}":{NUMBER}' for key in self.numbers]
        optional_patterns = [f'(?:,"{key}":{NUMBER})?' for key in self.optional_numbers]
        return _matches_object_pattern(
            text, ",".join(required_patterns) + "".join(optional_patterns)
        )

    def positions(self, key: str) -> range:
        """Return the member indices at which the key can appear."""
        keys = self.strings + self.numbers + self.optional_numbers
        if key not in keys:
            return range(0)
        first_optional = len(self.strings + self.numbers)
        return range(min(keys.index(key), first_optional), keys.index(key) + 1)


def is_flat_object(text: str) -> str:
    """Check whether the text is a flat JSON object with at least one member. False for null."""
    return _matches_object_pattern(text, f"{_FLAT_MEMBER}(?:,{_FLAT_MEMBER})*+")


def is_json(text: str) -> str:
    """Check whether the text is exactly one RFC 8259 value. False for null."""
    return f"if({is_flat_object(text)}, true, size({_parse_single_value(text, 'string')}) = 1)"


def extract_member_tokens(
    text: str, keys: Sequence[str], expected_layout: KeyLayout
) -> str:
    """Extract the keys' tokens as a struct in a one-element array; empty for non-object input.

    Only top-level keys are read. Duplicate keys resolve to their last value.
    """
    return f"""CASE
        WHEN {expected_layout.matches(text)} THEN {_extract_by_split(text, keys, expected_layout)}
        WHEN {is_flat_object(text)} THEN {_extract_by_search(text, keys)}
        ELSE {_extract_by_parse(text, keys)} END"""


def extract_member_types(text: str) -> str:
    """Extract ``(key, json_type)`` for each top-level member, preserving order and duplicates."""
    parsed = _parse_single_object(text, "map<string, string>")
    return f"""transform(map_entries(get({parsed}, 0)),
        entry -> named_struct('key', entry.key, 'json_type', {json_type("entry.value")}))"""


def _matches_object_pattern(text: str, members_pattern: str) -> str:
    return rf"({text} IS NOT NULL AND {text} RLIKE r'\A\{{{members_pattern}\}}\z')"


def _build_token_struct(
    keys: Sequence[str], extract_token: Callable[[str], str]
) -> str:
    fields = ", ".join(f"'{key}', {extract_token(key)}" for key in keys)
    return f"named_struct({fields})"


def _strip_closing_delimiters(value: str) -> str:
    return f"""trim(TRAILING '"}}' FROM {value})"""


def _extract_by_split(text: str, keys: Sequence[str], layout: KeyLayout) -> str:
    def extract_token(key: str) -> str:
        token = "''"
        for position in layout.positions(key):
            member = f"get(members, {position})"
            key_prefix = f'"{key}":' if position else f'{{"{key}":'
            value = _strip_closing_delimiters(
                f"substr({member}, {len(key_prefix) + 1})"
            )
            token = f"if(startswith({member}, '{key_prefix}'), {value}, {token})"
        return token

    return f"transform(array(split({text}, ',')), members -> {_build_token_struct(keys, extract_token)})"


def _extract_by_search(text: str, keys: Sequence[str]) -> str:
    """Extract each token from between the last occurrence of its key and the next comma.

    A comma is prepended to the text so that a missing key yields an empty token.
    """

    def extract_token(key: str) -> str:
        suffix = f"""substring_index(concat(',', {text}), '"{key}":', -1)"""
        return _strip_closing_delimiters(f"substring_index({suffix}, ',', 1)")

    return f"array({_build_token_struct(keys, extract_token)})"


def _extract_by_parse(text: str, keys: Sequence[str]) -> str:
    def extract_token(key: str) -> str:
        tagged_value = f"members.`{key}`"
        return f"""if({is_string(tagged_value)}, {tagged_value}, coalesce(substring_index({tagged_value}, '"', 1), ''))"""

    fields = ", ".join(f"`{key}`: string" for key in [*keys, _SENTINEL])
    parsed = _parse_single_object(text, f"struct<{fields}>")
    return f"transform({parsed}, members -> {_build_token_struct(keys, extract_token)})"


def _parse_single_object(text: str, data_type: str) -> str:
    """Parse a JSON object into a one-element array; empty for any other input.

    Scalar members are first rewritten as type-tagged strings: ``7`` is read as ``7"``, and
    ``"x"`` as ``"x``. Text without a closing brace skips the parser, since parse errors are slow.
    """
    candidate = f"if(contains({text}, '}}'), {text}, NULL)"
    tagged_json = (
        rf"""regexp_replace({candidate}, r'{_NEXT_SCALAR_MEMBER}', r'$1"$2\\"$3"')"""
    )
    return f"array_compact(transform({_parse_single_value(tagged_json, data_type)}, one -> one.{_SENTINEL}[0]))"


def _parse_single_value(text: str, data_type: str) -> str:
    """Parse ``text`` into a one-element array; empty unless it is exactly one ``data_type`` value.

    The text is parsed as the first of two array elements, followed by a sentinel. The parser
    reaches the sentinel only if nothing but whitespace follows the value.
    """
    wrapped_json = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":"{_SENTINEL}"}}]}}')"""
    parsed = f"from_json({wrapped_json}, '{_SENTINEL} array<{data_type}>, error string', {_STRICT_OPTIONS})"
    return f"""filter(array({parsed}), parsed ->
        parsed.error IS NULL
        AND size(parsed.{_SENTINEL}) = 2
        AND contains(string(parsed.{_SENTINEL}[1]), '{_SENTINEL}'))"""
