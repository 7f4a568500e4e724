"""JSON pretty-printing for human-readable logs."""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array_join, pandas_udf, split

from tickpane.session import pickle_module_by_value

pickle_module_by_value(__name__)

_INDENT = "    "
_encode_scalar = json.JSONEncoder().encode


class _Verbatim(str):
    """Text emitted without JSON encoding: punctuation or an original numeric literal."""


def _format_json(document: object) -> str:
    """Format like ``json.dumps(indent=4)``, but preserve numbers like 1e999 and allow any depth."""
    parts = []
    stack = [("", document, "\n")]
    while stack:
        prefix, value, indent = stack.pop()
        if isinstance(value, _Verbatim):
            parts += prefix, value
        elif value and isinstance(value, dict | list):
            if isinstance(value, dict):
                brackets = "{}"
                members = [
                    (f"{_encode_scalar(key)}: ", item) for key, item in value.items()
                ]
            else:
                brackets = "[]"
                members = [("", item) for item in value]
            child_indent = indent + _INDENT
            parts += prefix, brackets[0]
            stack.append((indent, _Verbatim(brackets[1]), indent))
            stack += [
                (f",{child_indent}{key_prefix}", item, child_indent)
                for key_prefix, item in members[:0:-1]
            ]
            stack.append((child_indent + members[0][0], members[0][1], child_indent))
        else:
            parts += prefix, _encode_scalar(value)
    return "".join(parts)


def _format_json_batch(texts: pd.Series) -> pd.Series:
    decode = json.JSONDecoder(parse_float=_Verbatim, parse_int=_Verbatim).decode
    return texts.map(lambda text: _format_json(decode(text)), na_action="ignore")


def indent_json(valid_json: Column) -> Column:
    """Pretty-print valid JSON with one member per line and four-space indents, preserving nulls.

    A duplicate key appears once, at its first position and with its last value.
    """
    return pandas_udf(_format_json_batch, "string")(valid_json)


def indent_flat_json(flat_object: Column) -> Column:
    """Pretty-print a flat object with unique keys like :func:`indent_json`, without a Python UDF."""
    replacements = {"{": f"{{\n{_INDENT}", ":": ": ", ",": f",\n{_INDENT}", "}": "\n}"}
    for delimiter, replacement in replacements.items():
        flat_object = array_join(split(flat_object, f"\\{delimiter}"), replacement)
    return flat_object
