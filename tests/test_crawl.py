"""Crawling a listed lake and keeping its tables' partitions in the catalog."""

from datetime import datetime, timezone

from lakefeed.plans import lake
from lakefeed.sources import crawl
from tests.helpers import assert_same


def test_changes_match_reference_sql(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        assert_same(lake.incremental_crawl(spark, source), lake.INCREMENTAL_CRAWL_SQL, source)


def test_each_crawl_registers_only_what_was_added(spark, sf001, tmp_path):
    first, database = datetime(2026, 3, 15, tzinfo=timezone.utc), "crawl_test"
    changes = lake.incremental_crawl(spark, sf001, first, str(tmp_path), database)
    folders = crawl.registered_folders(spark, f"{database}.sensor_landing")
    everything = lake.discover_partitions(spark, sf001, str(tmp_path), "all_test").where("table_root = 'lake/sensor_landing/'")
    assert folders == {r.partition for r in everything.collect()} - {""}
    assert folders == crawl.registered_folders(spark, "all_test.sensor_landing")
    # Two spellings of one hour are two folders of the same table.
    assert any("Ingest_Hour=" in f for f in folders) and any("ingest_month=3/" in f for f in folders)
    tables = lake.lake_tables(spark, str(tmp_path), database)
    assert {root: register(changes.where(changes.table_root == root)) for root, register in tables.items()} == dict.fromkeys(tables, 0)
    later = datetime(2026, 5, 1, tzinfo=timezone.utc)
    assert lake.incremental_crawl(spark, sf001, later, str(tmp_path), database).isEmpty()
    assert crawl.registered_folders(spark, f"{database}.sensor_landing") == folders


def test_registered_partitions_are_read_by_their_columns(spark, tmp_path):
    # Made-up shipments in folders that spell the quarter in two ways.
    rows = spark.range(6).selectExpr("id AS shipmt_id")
    folders = ["quarter=1", "Quarter=1", "quarter=it's 100%25"]
    for folder in folders:
        rows.write.parquet(f"{tmp_path}/{lake.SHIPMENTS_ROOT}{folder}")
    register = lake.lake_tables(spark, str(tmp_path), "read_test")[lake.SHIPMENTS_ROOT]
    found = spark.createDataFrame([(f,) for f in folders], "partition string")
    assert register(found) == 3 and register(found) == 0
    table = spark.table("read_test.shipments")
    assert table.where("quarter = '1'").count() == 12 and table.where("quarter = \"it's 100%\"").count() == 6
