"""Resolve not-modified captures of a web archive to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakefeed.llm.text import stored

#: Headers that a not-modified answer may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Scheme and ``www.`` dropped, host in lower case, no fragment, default port or final slash."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^(?i)https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per ``revisit`` record with the latest earlier full response of its URL.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response``
    or ``revisit``), ``etag``, ``last_modified`` and ``headers`` (a map with names
    in lower case).  The result has ``record_id``, ``response_id``, ``status`` and
    the merged ``headers``.  The status is ``resolved`` when a validator that both
    have agrees (the entity tag decides before the date), ``changed`` when it
    does not, ``unchecked`` when they share none and ``missing`` without an earlier
    response, or with a null URL or time.  Only permitted headers of the revisit
    replace those of the response.  Of responses at the same instant the
    one with the largest id is the latest; an equal time is not earlier.

    Rows are sorted by URL and time in ranges, so a URL with very many captures
    spreads over several tasks; each range starts from the last response before it.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "kind", "etag", "last_modified", "headers"
    )
    timed = rows.filter("page is not null and captured_at is not null")
    order = ["page", "captured_at", "kind_order", "record_id"]
    timed = timed.withColumn("kind_order", F.when(F.col("kind") == "revisit", 0).otherwise(1))
    ranged = stored(timed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("kind") == "response", F.struct("record_id", "etag", "last_modified", "headers"))
    inside = Window.partitionBy("part", "page").orderBy("captured_at", "kind_order", "record_id")
    seen = ranged.withColumn("known", F.last(response, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    newest = F.max_by(response, F.when(F.col("kind") == "response", F.struct("captured_at", "record_id")))
    ends = ranged.groupBy("page", "part").agg(newest.alias("newest"))
    earlier = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "part", F.last("newest", ignorenulls=True).over(earlier).alias("carried")).filter("carried is not null")
    found = seen.filter("kind = 'revisit'").join(carried, ["page", "part"], "left").withColumn("full", F.coalesce("known", "carried"))
    same = F.coalesce(F.col("etag") == F.col("full.etag"), F.col("last_modified") == F.col("full.last_modified"))
    status = F.when(F.col("full").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    none = F.expr("map_from_arrays(array(), array())").cast("map<string,string>")
    permitted = F.map_filter(F.coalesce("headers", none), lambda k, _: k.isin(*UPDATED_HEADERS))
    stored_headers = F.coalesce(F.col("full.headers"), none)
    merged = F.map_concat(F.map_filter(stored_headers, lambda k, _: ~F.array_contains(F.map_keys(permitted), k)), permitted)
    resolved = found.select(
        "record_id", F.col("full.record_id").alias("response_id"), status.alias("status"),
        F.when(status.isin("resolved", "unchecked"), merged).alias("headers"),
    )
    lost = rows.filter("kind = 'revisit' and (page is null or captured_at is null)").select(
        "record_id", F.lit(None).cast(records.schema["record_id"].dataType).alias("response_id"),
        F.lit("missing").alias("status"), F.lit(None).cast("map<string,string>").alias("headers"),
    )
    return resolved.union(lost)
