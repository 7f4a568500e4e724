"""Decoding of loosely typed JSON messages into the columns of the trade archive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tickpane.functions.json_objects import extract_member_tokens
from tickpane.functions.json_tokens import number_text, scalar_text
from tickpane.functions.numbers import parse_finite, parse_integer
from tickpane.functions.payloads import TRADE_LAYOUT


@dataclass(frozen=True)
class Field:
    """Maps a message key to a column: ``read`` its JSON token, then ``parse`` the result."""

    key: str
    read: Callable[[str], str] = scalar_text
    parse: Callable[[Column], Column] | None = None


# Maps each archive column to its source key in the trade message.
FIELDS = {
    "msg_type": Field("TYPE"),
    "market": Field("M"),
    "fsym": Field("FSYM"),
    "tsym": Field("TSYM"),
    "flags": Field("F"),
    "trade_id": Field("ID"),
    "ts": Field("TS", number_text, parse_integer),
    "qty": Field("Q", number_text, parse_finite),
    "price": Field("P", number_text, parse_finite),
    "total": Field("TOTAL", number_text, parse_finite),
    "rts": Field("RTS", number_text, parse_integer),
    "ccseq": Field("CCSEQ", number_text, parse_integer),
    "tsns": Field("TSNS", number_text, parse_integer),
    "rtsns": Field("RTSNS", number_text, parse_integer),
}
DOCUMENTED_KEYS = tuple(field.key for field in FIELDS.values())
AMOUNT_COLUMNS = {
    field.key: name for name, field in FIELDS.items() if field.parse is parse_finite
}


def decode(df: DataFrame, *columns: str, **fields: Field) -> DataFrame:
    """Add typed columns parsed from the JSON ``payload`` of a batch or streaming DataFrame.

    ``columns`` selects entries of ``FIELDS``, and ``fields`` defines custom decodings of their
    keys. ``msg_type`` and ``is_object`` are always added. Malformed payloads never raise: missing
    or invalid fields are null.
    """
    fields = {name: FIELDS[name] for name in ("msg_type", *columns)} | fields
    keys = list(dict.fromkeys(field.key for field in fields.values()))
    field_exprs = [
        f"{field.read(f'tokens.{field.key}')} AS {name}"
        for name, field in fields.items()
    ]
    message_expr = f"""transform(
        {extract_member_tokens("payload", keys, TRADE_LAYOUT)},
        tokens -> struct(true AS is_object, {", ".join(field_exprs)}))"""
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    extracted_df = df.selectExpr("*", f"{message_expr} AS _message").selectExpr(
        "* EXCEPT (_message)", "inline_outer(_message)"
    )
    parsed_cols = {
        name: field.parse(extracted_df[name])
        for name, field in fields.items()
        if field.parse
    }
    return extracted_df.withColumns(
        {"is_object": extracted_df["is_object"].isNotNull(), **parsed_cols}
    )
