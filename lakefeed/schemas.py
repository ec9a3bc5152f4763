"""Schemas of the message envelope, the payloads and the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


_TYPES = {
    "string": StringType,
    "timestamp": TimestampType,
    "timestamp_ntz": TimestampNTZType,
    "int": IntegerType,
    "bigint": LongType,
    "double": DoubleType,
    "boolean": BooleanType,
    "binary": BinaryType,
}


def flat_schema(spec: str) -> StructType:
    """A flat schema from ``"name type, name type"`` text, without a session."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _TYPES[dtype]()))
    return StructType(fields)


_struct = flat_schema


def spark_type(name: str):
    """The Spark type for a simple type name such as ``bigint`` or ``string``."""
    return _TYPES[name]()


# One envelope for every transport, shaped like Spark's Kafka source.  A
# sharded stream's sequence number rides in ``sequence``.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("sequence", StringType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Device readings on the sensor topic.
SENSOR = _struct(
    "client_id string, timestamp timestamp, humidity int, temperature int, pressure int, "
    "pitch string, roll string, yaw string, count bigint"
)

# Heart-rate readings on the health topics.
HEART_RATE = _struct("heartRate int, userId string, rateType string, dateTime timestamp")

# Stock ticks on the tick stream.
TICK = _struct("EVENT_TIME timestamp, TICKER string, PRICE double")

WAREHOUSE = _struct(
    "w_warehouse_sk bigint, w_warehouse_id string, w_warehouse_name string, w_warehouse_sq_ft bigint, "
    "w_street_number bigint, w_street_name string, w_street_type string, w_suite_number string, "
    "w_city string, w_county string, w_state string, w_zip bigint, w_country string, w_gmt_offset bigint"
)

SHIPMENTS = _struct(
    "shipmt_id bigint, orig_state bigint, orig_ma bigint, orig_cfs_area string, dest_state bigint, "
    "dest_ma bigint, dest_cfs_area string, naics bigint, quarter bigint, sctg string, mode bigint, "
    "shipmt_value bigint, shipmt_wght bigint, shipmt_dist_gc bigint, shipmt_dist_routed bigint, "
    "temp_cntl_yn string, export_yn string, export_cntry string, hazmat string, wgt_factor double"
)

_SALES_BIGINT = [
    "cs_sold_date_sk", "cs_sold_time_sk", "cs_ship_date_sk", "cs_bill_customer_sk", "cs_bill_cdemo_sk",
    "cs_bill_hdemo_sk", "cs_bill_addr_sk", "cs_ship_customer_sk", "cs_ship_cdemo_sk", "cs_ship_hdemo_sk",
    "cs_ship_addr_sk", "cs_call_center_sk", "cs_catalog_page_sk", "cs_ship_mode_sk", "cs_warehouse_sk",
    "cs_item_sk", "cs_promo_sk", "cs_order_number", "cs_quantity",
]
_SALES_DOUBLE = [
    "cs_wholesale_cost", "cs_list_price", "cs_sales_price", "cs_ext_discount_amt", "cs_ext_sales_price",
    "cs_ext_wholesale_cost", "cs_ext_list_price", "cs_ext_tax_double", "cs_coupon_amt", "cs_ext_ship_cost",
    "cs_net_paid", "cs_net_paid_inc_tax", "cs_net_paid_inc_ship", "cs_net_paid_inc_ship_tax",
    "cs_net_profit_double",
]
CATALOG_SALES = StructType(
    [StructField(n, LongType()) for n in _SALES_BIGINT] + [StructField(n, DoubleType()) for n in _SALES_DOUBLE]
)

# Used-car listings: the CSV header order and the declared target types.
CAR_LISTING_FIELDS = [
    "maker_key", "model_key", "mileage", "engine_power", "registration_date", "fuel", "paint_color",
    "car_type", "feature_1", "feature_2", "feature_3", "feature_4", "feature_5", "feature_6", "feature_7",
    "feature_8", "price", "sold_at",
]
CAR_LISTING = StructType(
    [
        StructField("maker_key", StringType()),
        StructField("model_key", StringType()),
        StructField("mileage", IntegerType()),
        StructField("engine_power", IntegerType()),
        StructField("registration_date", TimestampNTZType()),
        StructField("fuel", StringType()),
        StructField("paint_color", StringType()),
        StructField("car_type", StringType()),
    ]
    + [StructField(f"feature_{i}", StringType()) for i in range(1, 9)]
    + [StructField("price", IntegerType()), StructField("sold_at", TimestampNTZType())]
)

# Declared widths (characters) of the used-car table's text columns.
CAR_LISTING_WIDTHS = {
    "maker_key": 3,
    "model_key": 30,
    "fuel": 13,
    "paint_color": 5,
    "car_type": 10,
    **{f"feature_{i}": 10 for i in range(1, 9)},
}

# Database DDL types for the used-car table; ``id`` is the generated key.
CAR_LISTING_DDL_TYPES = {
    **{name: f"VARCHAR({width})" for name, width in CAR_LISTING_WIDTHS.items()},
    "mileage": "INTEGER",
    "engine_power": "INTEGER",
    "price": "INTEGER",
    "registration_date": "TIMESTAMP",
    "sold_at": "TIMESTAMP",
}

__all__ = [
    "ENVELOPE", "ENVELOPE_COLUMNS", "SENSOR", "HEART_RATE", "TICK", "WAREHOUSE", "SHIPMENTS",
    "CATALOG_SALES", "CAR_LISTING", "CAR_LISTING_FIELDS", "CAR_LISTING_WIDTHS", "CAR_LISTING_DDL_TYPES",
]
