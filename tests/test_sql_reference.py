"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import pytest

from lakefeed.plans import messages, reports, tables
from tests.helpers import assert_same

CASES = [
    (tables.select_all, tables.SELECT_ALL_SQL),
    (tables.select_columns, tables.SELECT_COLUMNS_SQL),
    (tables.apply_mapping, tables.APPLY_MAPPING_SQL),
    (tables.filter_rows, tables.FILTER_ROWS_SQL),
    (tables.incremental_extract, tables.INCREMENTAL_EXTRACT_SQL),
    (tables.python_row_filter, tables.INCREMENTAL_EXTRACT_SQL),
    (tables.order_limit, tables.ORDER_LIMIT_SQL),
    (tables.count_rows, tables.COUNT_ROWS_SQL),
    (tables.inner_join, tables.INNER_JOIN_SQL),
    (tables.grouped_totals, tables.GROUPED_TOTALS_SQL),
    (reports.warehouse_report, tables.WAREHOUSE_REPORT_SQL),
    (tables.load_constraints, tables.LOAD_CONSTRAINTS_SQL),
    (tables.surrogate_key, tables.SURROGATE_KEY_SQL),
    (messages.topic_rule, messages.TOPIC_RULE_SQL),
    (messages.topic_wildcard_rule, messages.TOPIC_WILDCARD_RULE_SQL),
    (messages.format_timestamps, messages.FORMAT_TIMESTAMPS_SQL),
    (messages.ingest_time_columns, messages.INGEST_TIME_COLUMNS_SQL),
    (messages.time_prefix_delivery, messages.TIME_PREFIX_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:13], ids=[c[0].__name__ for c in CASES[:13]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
