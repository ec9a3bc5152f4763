"""Decoding the message envelope by topic, and inferring a payload schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakefeed.functions.json_codec import alone, decode_payload, in_array
from lakefeed.functions.topics import topic_matches
from lakefeed.schemas import HEART_RATE, SENSOR, TICK

SENSOR_TOPIC = "sensor-readings"
TICK_TOPIC = "tick-stream"
HEALTH_FILTER = "/health/#"
LOG_TOPIC = "ops/log"

ENVELOPE_KEEP = ["topic", "partition", "offset", "timestamp"]


def decode_topic(envelope: DataFrame, topic: str, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Messages of one exact topic, decoded with a schema (errors included)."""
    return decode_payload(envelope.where(F.col("topic") == F.lit(topic)), schema, keep=keep)


def decode_filter(envelope: DataFrame, topic_filter: str, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Messages whose topic matches a wildcard filter, decoded with a schema."""
    return decode_payload(envelope.where(topic_matches(topic_filter)), schema, keep=keep)


def decoded(df: DataFrame) -> DataFrame:
    return df.where(F.col("error_type").isNull())


def sensor_rows(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return decoded(decode_topic(envelope, SENSOR_TOPIC, SENSOR, keep=keep if keep is not None else []))


def heart_rate_rows(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return decoded(decode_filter(envelope, HEALTH_FILTER, HEART_RATE, keep=keep if keep is not None else []))


def tick_rows(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return decoded(decode_topic(envelope, TICK_TOPIC, TICK, keep=keep if keep is not None else []))


# Topic families and the schema each is checked with; other topics pass unchecked.
TOPIC_SCHEMAS = [
    ("exact", SENSOR_TOPIC, SENSOR),
    ("exact", TICK_TOPIC, TICK),
    ("filter", HEALTH_FILTER, HEART_RATE),
]


def classify_messages(envelope: DataFrame) -> DataFrame:
    """Every message with its ``error_type`` under its topic's schema.

    Every payload is parsed once; which fields it must keep to depends on its
    topic.  Messages of other topics are not checked.
    """
    cols = envelope.columns
    # Envelope columns travel under private names: payload fields may share them.
    carried = envelope.select(*[F.col(f"`{c}`").alias(f"__m_{c}") for c in cols])
    topic, checked, only_where, fields = "__m_topic", F.lit(False), {}, []
    for kind, name, schema in TOPIC_SCHEMAS:
        family = (F.col(topic) == F.lit(name)) if kind == "exact" else topic_matches(name, topic)
        checked = checked | family
        only_where |= dict.fromkeys(schema.names, family)
        fields += schema.fields
    decoded = decode_payload(carried, StructType(fields), value_col="__m_value", keep=carried.columns, only_where=only_where)
    return decoded.select(*[F.col(f"__m_{c}").alias(c) for c in cols], F.when(checked, F.col("error_type")).alias("error_type"))


_KINDS = {
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
}


def infer_payload_schema(envelope: DataFrame) -> DataFrame:
    """(column_name, data_type) of every top-level key seen in JSON-object payloads.

    Integers are bigint; other numbers, or integers mixed with them, double;
    objects struct; a key seen with conflicting kinds, or only as JSON null,
    string.  Payloads that are not one JSON object are ignored.  Keys are
    exploded per payload and their kinds combined per key with a partial
    aggregation.
    """
    text = F.col("value").cast("string")
    wrapped = in_array(text)
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    one_object = (
        alone(wrapped)
        & text.rlike(r"^[ \t\r\n]*\{")
    )
    as_map = F.try_variant_get(obj, "$", "map<string,variant>")
    pairs = envelope.where(F.col("value").isNotNull()).select(F.when(one_object, as_map).alias("m")).where(
        F.col("m").isNotNull()
    ).select(F.explode("m").alias("column_name", "v"))
    kind = F.schema_of_variant("v")
    mapped = F.coalesce(
        *[F.when(kind == F.lit(k), F.lit(v)) for k, v in _KINDS.items()],
        F.when(kind.startswith("DECIMAL"), F.lit("double")),
        F.when(kind.startswith("OBJECT"), F.lit("struct")),
        F.when(kind.startswith("ARRAY"), F.lit("array")),
    )
    kinds = pairs.groupBy("column_name").agg(F.collect_set(mapped).alias("kinds"))
    numeric = F.forall("kinds", lambda k: k.isin("bigint", "double"))
    data_type = (
        F.when(F.size("kinds") == 0, F.lit("string"))
        .when(F.size("kinds") == 1, F.element_at("kinds", 1))
        .when(numeric, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return kinds.select("column_name", data_type.alias("data_type")).orderBy("column_name")


def schema_drift(envelope: DataFrame, schema: StructType) -> dict[str, str]:
    """Payload keys that the declared schema lacks or declares as another kind, with the type they have.

    Numbers match numbers, and text matches text and times.
    """
    kinds = {"bigint": "number", "double": "number", "int": "number", "timestamp": "string"}
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    found = {r["column_name"]: r["data_type"] for r in infer_payload_schema(envelope).collect()}
    return {name: kind for name, kind in found.items() if kinds.get(kind, kind) != kinds.get(declared.get(name), declared.get(name))}
