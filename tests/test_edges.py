"""Edge cases on small made-up rows."""

import datetime as dt

from lakefeed.functions.timestamps import format_iso, ingest_columns, time_prefix
from lakefeed.operators import aggregates, windows

T0 = dt.datetime(2026, 3, 14, 9, 0, 0)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_top_k_ties_window_edges_and_nulls(spark):
    # Made-up ticks: a tie at rank 2, a null item, and an event exactly on the window edge.
    rows = [(_ts(0), "B"), (_ts(1), "A"), (_ts(2), "C"), (_ts(3), "A"), (_ts(4), "B"), (_ts(5), None),
            (_ts(59.999999), "C"), (_ts(60), "Z")]
    df = spark.createDataFrame(rows, "t timestamp, item string")
    got = [(r["window_start"], r["rank"], r["item"], r["most_frequent_values"])
           for r in windows.top_k_tumbling(df, "t", "item", 2, "60 seconds").orderBy("window_start", "rank").collect()]
    assert got == [(T0, 1, "A", 2), (T0, 2, "B", 2), (_ts(60), 1, "Z", 1)]


def test_fewer_items_than_k(spark):
    df = spark.createDataFrame([(_ts(0), "A")], "t timestamp, item string")
    assert windows.top_k_tumbling(df, "t", "item", 5).count() == 1


def test_totals_with_null_unmatched_and_shared_names(spark):
    # Made-up sales and warehouses.
    sales = spark.createDataFrame(
        [(1, 10.0, 1.0, 2.0), (2, 5.0, None, 1.0), (3, None, None, None), (None, 7.0, 7.0, 7.0), (9, 1.0, 1.0, 1.0)],
        "cs_warehouse_sk bigint, cs_list_price double, cs_net_profit_double double, cs_wholesale_cost double",
    )
    wh = spark.createDataFrame([(1, "North", "Oslo"), (2, "North", "Oslo"), (3, "Empty", None)],
                               "w_warehouse_sk bigint, w_warehouse_name string, w_city string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in aggregates.warehouse_totals(sales, wh).collect()}
    assert got == {("North", "Oslo"): (2, 15.0, 1.0, 3.0), ("Empty", None): (1, None, None, None)}


def test_totals_of_empty_input(spark):
    sales = spark.createDataFrame([], "cs_warehouse_sk bigint, cs_list_price double, cs_net_profit_double double, cs_wholesale_cost double")
    wh = spark.createDataFrame([(1, "North", "Oslo")], "w_warehouse_sk bigint, w_warehouse_name string, w_city string")
    assert aggregates.warehouse_totals(sales, wh).count() == 0


def test_ingest_columns_at_calendar_boundaries(spark):
    times = [dt.datetime(2025, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 3, 9, 7, 5, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [tuple(r) for r in df.select(*ingest_columns("t")).collect()]
    assert got == [("2025", "12", "31", "23"), ("2026", "01", "01", "00"), ("2026", "03", "09", "07")]
    prefixes = [r[0] for r in df.select(time_prefix("year=!{timestamp:yyyy}/month=!{timestamp:MM}/", "t")).collect()]
    assert prefixes == ["year=2025/month=12/", "year=2026/month=01/", "year=2026/month=03/"]


def test_iso_text_drops_a_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 1, 2, 3),), (dt.datetime(2026, 3, 1, 1, 2, 3, 450),)], "t timestamp")
    assert [r[0] for r in df.select(format_iso("t")).collect()] == ["2026-03-01T01:02:03", "2026-03-01T01:02:03.000450"]


def test_incremental_cutoff_is_inclusive_and_skips_nulls(spark):
    from lakefeed.operators.transforms import incremental_extract

    df = spark.createDataFrame([(9,), (10,), (11,), (None,)], "k bigint")
    assert sorted(r["k"] for r in incremental_extract(df, "k", 10).collect()) == [10, 11]
    assert incremental_extract(df, "k", 12).count() <= incremental_extract(df, "k", 10).count()
