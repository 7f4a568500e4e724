"""Repair otherwise valid messages that are array-wrapped, double-encoded or have miscased keys."""

import json
import re
import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    pandas_udf,
    substring,
    when,
)

from tickpane.functions.json_objects import is_json
from tickpane.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SPACE = " \t\r\n"
_UPPER_CASE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
_BRACKET_OR_STRING = re.compile(rf'[][{{}}]|("(?:[^"\\]++|\\.)*+")([{_SPACE}]*+:)?')


def unwrap_json(column: str) -> Column:
    """Strip a JSON array's outer brackets or decode a JSON string; leave other text unchanged."""
    text = btrim(column, lit(_SPACE))
    decoded = get(from_json(concat(lit("["), text, lit("]")), "array<string>"), 0)
    return (
        when(
            text.startswith("[") & text.endswith("]"),
            substring(text, 2, length(text) - 2),
        )
        .when(text.startswith('"') & expr(is_json(column)), decoded)
        .otherwise(col(column))
    )


def with_upper_case_keys(valid_object: Column) -> Column:
    """Uppercase the ASCII letters in a JSON object's top-level keys, leaving the rest unchanged."""
    return pandas_udf(_upper_case_keys_batch, "string")(valid_object)


def _upper_case_keys_batch(objects: pd.Series) -> pd.Series:
    return objects.map(_upper_case_keys, na_action="ignore")


def _upper_case_keys(text: str) -> str:
    depth = 0

    def replace_token(match: re.Match) -> str:
        nonlocal depth
        string_literal, colon = match.groups()
        if not string_literal:
            depth += 1 if match[0] in "[{" else -1
        elif colon and depth == 1:
            return json.dumps(json.loads(string_literal).translate(_UPPER_CASE)) + colon
        return match[0]

    return _BRACKET_OR_STRING.sub(replace_token, text)
