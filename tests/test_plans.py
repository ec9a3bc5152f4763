"""Physical-plan checks: pushdown, pruning, partial aggregation, no Python on the row path."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from lakefeed.plans import messages, tables


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_report_reads_four_columns_and_aggregates_before_the_join(spark, sf001):
    text = plan(tables.grouped_totals(spark, sf001))
    sales_scan = [s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", text) if "cs_" in s][0]
    assert sales_scan.count(":") == 4
    assert "partial_sum" in text and "BroadcastHashJoin" in text
    assert "Python" not in text


def test_top_k_limits_each_window_before_the_shuffle(spark, sf001):
    text = plan(messages.ticker_top_k_batch(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_redeliveries_merge_sessions_before_the_shuffle(spark, sf001):
    # In the printed tree, operators below the shuffle come after it.
    text = plan(messages.redelivery_dedup(spark, sf001), mode="simple")
    assert text.index("partial_min_by") > text.index("Exchange hashpartitioning(topic")


def test_topic_filters_reach_the_scan(spark, sf001):
    exact = plan(messages.topic_rule(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,sensor-readings\)", exact)
    wildcard = plan(messages.topic_wildcard_rule(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(topic,/health\)", wildcard)


def test_cutoff_reaches_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/catalog_sales.parquet").where(F.col("cs_sold_date_sk") >= 2452539)
    assert "GreaterThanOrEqual(cs_sold_date_sk,2452539)" in plan(df)


def test_decoding_runs_in_the_jvm(spark, sf001):
    for job in (messages.decode_json, messages.count_by_keys, messages.tumbling_counts):
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_row_filter_udf_is_the_only_python(spark, sf001):
    assert "ArrowEvalPython" in plan(tables.python_row_filter(spark, sf001))
