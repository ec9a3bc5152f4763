"""Strict JSON payload decoding and encoding.

A payload decodes when it is exactly one complete JSON object.  Keys match the
declared names exactly; a missing key or a JSON null gives null; undeclared keys
are ignored.  Every message gets exactly one outcome:

* ``empty_payload``   -- the value is null or has zero bytes;
* ``malformed_json``  -- anything else that is not one JSON object (truncated
  text, plain text, arrays, several objects back to back);
* ``schema_mismatch`` -- a declared key holds a value of another JSON type, such
  as a quoted number where a number is declared, a number or an object where
  text is declared, or time text that is not in a zone-less shape;
* null                -- decoded; the declared fields are filled.

The work stays inside the JVM: the payload is parsed once into a VARIANT and
each declared field is type-checked with ``schema_of_variant``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakefeed.functions.timestamps import parse_zoneless

EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
SCHEMA_MISMATCH = "schema_mismatch"
# Follows each text while it is parsed; random, so that no payload holds it.
_MARK = uuid.uuid4().hex
ERROR_TYPES = (EMPTY_PAYLOAD, MALFORMED_JSON, SCHEMA_MISMATCH)

_NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def _key_path(key: str) -> str:
    if "'" in key or "\\" in key:
        raise ValueError(f"payload key {key!r} cannot be addressed")
    return f"$['{key}']"


def _field(value: Column, dtype: DataType, kind: Column) -> tuple[Column, Column]:
    """(typed value, type is acceptable) for one declared field of JSON kind ``kind``."""
    absent = value.isNull() | (kind == F.lit("VOID"))
    if isinstance(dtype, StringType):
        ok = kind == F.lit("STRING")
        typed = F.try_variant_get(value, "$", "string")
    elif isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        typed = F.try_variant_get(value, "$", dtype.simpleString())
        ok = (kind == F.lit("BIGINT")) & typed.isNotNull()
    elif isinstance(dtype, (DoubleType, FloatType)):
        ok = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
        typed = F.try_variant_get(value, "$", dtype.simpleString())
    elif isinstance(dtype, DecimalType):
        typed = F.try_variant_get(value, "$", dtype.simpleString())
        ok = (kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")) & typed.isNotNull()
    elif isinstance(dtype, BooleanType):
        ok = kind == F.lit("BOOLEAN")
        typed = F.try_variant_get(value, "$", "boolean")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        parsed = parse_zoneless(F.try_variant_get(value, "$", "string"))
        typed = parsed.cast(dtype)
        ok = (kind == F.lit("STRING")) & parsed.isNotNull()
    elif isinstance(dtype, DateType):
        typed = F.try_to_date(F.try_variant_get(value, "$", "string"), "yyyy-MM-dd")
        ok = (kind == F.lit("STRING")) & typed.isNotNull()
    else:
        typed = F.try_variant_get(value, "$", dtype.simpleString())
        ok = typed.isNotNull()
    return F.when(absent, F.lit(None).cast(dtype)).otherwise(typed), absent | ok


def in_array(text: Column) -> Column:
    """Parse a text as the first element of an array that a known mark ends.

    The parser stops at the first closing bracket.  Only a text that is one
    value leaves the mark in second place; see :func:`alone`.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))


def alone(parsed: Column) -> Column:
    """True if :func:`in_array` read exactly one value, with nothing after it."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == F.lit(_MARK), F.lit(False))


def decode_payload(
    df: DataFrame,
    schema: StructType,
    value_col: str = "value",
    keep: list[str] | None = None,
    key_map: Mapping[str, str] | None = None,
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the declared fields and ``error_type`` to every row.

    ``keep`` lists the input columns to carry along (all of them by default).
    A field named in ``only_where`` is declared only for rows where that
    condition on the kept columns holds.
    The payload is parsed once, by a one-row generator the optimizer keeps
    apart; key lookups, JSON kinds and typed values are plain projections
    fused into generated code; the typed values and the error leave through a
    second generator, so a later filter on ``error_type`` stops there instead
    of recomputing the decoding below it.
    """
    key_map = dict(key_map or {})
    kept = list(df.columns) if keep is None else list(keep)
    keep_cols = [F.col(f"`{c}`") for c in kept]
    names = [f.name for f in schema.fields]
    value = F.col(f"`{value_col}`")
    text = value.cast("string")
    base = df.select(*keep_cols, (value.isNull() | (F.octet_length(value) == 0)).alias("__empty"), text.alias("__text"))
    wrapped = in_array(F.col("__text"))
    parsed = base.select("*", F.inline(F.array(F.struct(wrapped.alias("__w")))))
    one_object = (
        alone(F.col("__w"))
        & F.ltrim(F.col("__text"), F.lit(" \t\r\n")).startswith("{")
    )
    where = only_where or {}

    def looked_for(name: str, found: Column) -> Column:
        return F.when(where[name], found) if name in where else found

    paths = [f"$[0]{_key_path(key_map.get(n, n))[1:]}" for n in names]
    looked_up = parsed.select(
        *[F.col(f"`{c}`") for c in kept], "__empty", one_object.alias("__one"),
        *[looked_for(n, F.try_variant_get("__w", p, "variant")).alias(f"__f{i}") for i, (n, p) in enumerate(zip(names, paths))],
    )
    kinds = looked_up.select("*", *[F.schema_of_variant(f"__f{i}").alias(f"__k{i}") for i in range(len(names))])
    vals, all_ok = [], F.lit(True)
    for i, field in enumerate(schema.fields):
        val, ok = _field(F.col(f"__f{i}"), field.dataType, F.col(f"__k{i}"))
        vals.append(val.alias(f"__v{i}"))
        all_ok = all_ok & ok
    error = (
        F.when(F.col("__empty"), F.lit(EMPTY_PAYLOAD))
        .when(~F.col("__one"), F.lit(MALFORMED_JSON))
        .when(~all_ok, F.lit(SCHEMA_MISMATCH))
    )
    typed = kinds.select(*[F.col(f"`{c}`") for c in kept], F.inline(F.array(F.struct(*vals, error.alias("error_type")))))
    return typed.select(
        *[F.col(f"`{c}`") for c in kept],
        *[F.when(F.col("error_type").isNull(), F.col(f"__v{i}")).alias(n) for i, n in enumerate(names)],
        "error_type",
    )


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """Only the messages that decoded."""
    return decoded.where(F.col("error_type").isNull())


def failed_rows(decoded: DataFrame) -> DataFrame:
    """Only the messages that failed, with their error type."""
    return decoded.where(F.col("error_type").isNotNull())


def encode_payload(columns: list[str] | None = None, df: DataFrame | None = None) -> Column:
    """UTF-8 JSON object of the given columns, in order, nulls written as null."""
    if columns is None:
        if df is None:
            raise ValueError("give the columns or the DataFrame")
        columns = df.columns
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    ).cast("binary")
