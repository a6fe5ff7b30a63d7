"""Test each built-in query against its reference SQL, or a brute-force implementation if SQL cannot express it."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from millrace.queries import (
    bank,
    cleaning,
    exports,
    expressions,
    lending,
    loads,
    logs,
    profiling,
    relational,
    sales,
    sql,
    streams,
)
from tests import models
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    to_rows,
    run_sql,
)

QUERY_SQL_PAIRS = [
    (bank.bank_period_close, bank.BANK_PERIOD_CLOSE_SQL),
    (bank.ledger_balances, bank.LEDGER_BALANCES_SQL),
    (bank.ledger_transfers, bank.LEDGER_TRANSFERS_SQL),
    (bank.ledger_overdraft, bank.LEDGER_OVERDRAFT_SQL),
    (bank.ledger_interest, bank.LEDGER_INTEREST_SQL),
    (bank.ledger_compound_interest, bank.LEDGER_COMPOUND_INTEREST_SQL),
    (bank.validate_transactions, bank.VALIDATE_TRANSACTIONS_SQL),
    (bank.surrogate_keys, bank.SURROGATE_KEYS_SQL),
    (cleaning.dropna_any, cleaning.DROPNA_ANY_SQL),
    (cleaning.dropna_all, cleaning.DROPNA_ALL_SQL),
    (cleaning.dropna_subset, cleaning.DROPNA_SUBSET_SQL),
    (cleaning.dropna_thresh, cleaning.DROPNA_THRESH_SQL),
    (cleaning.drop_null_columns, cleaning.DROP_NULL_COLUMNS_SQL),
    (cleaning.drop_duplicate_rows, cleaning.DROP_DUPLICATE_ROWS_SQL),
    (cleaning.fill_constant, cleaning.FILL_CONSTANT_SQL),
    (cleaning.fill_by_column, cleaning.FILL_BY_COLUMN_SQL),
    (cleaning.fill_mean, cleaning.FILL_MEAN_SQL),
    (cleaning.fill_median, cleaning.FILL_MEDIAN_SQL),
    (cleaning.fill_forward, cleaning.FILL_FORWARD_SQL),
    (cleaning.fill_backward, cleaning.FILL_BACKWARD_SQL),
    (cleaning.fill_gaps_by_customer, cleaning.FILL_GAPS_BY_CUSTOMER_SQL),
    (cleaning.minmax_scale, cleaning.MINMAX_SCALE_SQL),
    (cleaning.impute_columns, cleaning.IMPUTE_COLUMNS_SQL),
    (cleaning.fit_apply_impute_scale, cleaning.FIT_APPLY_IMPUTE_SCALE_SQL),
    (cleaning.standardize_text, cleaning.STANDARDIZE_TEXT_SQL),
    (cleaning.validate_rows, cleaning.VALIDATE_ROWS_SQL),
    (cleaning.validate_customer_emails, cleaning.VALIDATE_CUSTOMER_EMAILS_SQL),
    (exports.sink_parquet, exports.SINK_PARQUET_SQL),
    (exports.sink_csv, exports.SINK_CSV_SQL),
    (exports.sink_json_lines, exports.SINK_JSON_LINES_SQL),
    (exports.sink_text, exports.SINK_TEXT_SQL),
    (exports.sink_split_by_year, exports.SINK_SPLIT_BY_YEAR_SQL),
    (expressions.parse_dates, expressions.PARSE_DATES_SQL),
    (expressions.date_parts, expressions.DATE_PARTS_SQL),
    (expressions.column_arithmetic, expressions.COLUMN_ARITHMETIC_SQL),
    (expressions.array_map, expressions.ARRAY_MAP_SQL),
    (expressions.array_filter, expressions.ARRAY_FILTER_SQL),
    (lending.lending_state, lending.LENDING_STATE_SQL),
    (lending.library_catalog_status, lending.LIBRARY_CATALOG_STATUS_SQL),
    (lending.member_holdings, lending.MEMBER_HOLDINGS_SQL),
    (lending.format_labels, lending.FORMAT_LABELS_SQL),
    (lending.search_first_match, lending.SEARCH_FIRST_MATCH_SQL),
    (loads.load_run_history, loads.LOAD_RUN_HISTORY_SQL),
    (loads.watermark_skipped_rows, loads.WATERMARK_SKIPPED_ROWS_SQL),
    (loads.load_reconciliation, loads.LOAD_RECONCILIATION_SQL),
    (loads.watermark_advance, loads.WATERMARK_ADVANCE_SQL),
    (loads.watermark_filter, loads.WATERMARK_FILTER_SQL),
    (loads.merge_upsert, loads.MERGE_UPSERT_SQL),
    (loads.load_audit_column, loads.LOAD_AUDIT_COLUMN_SQL),
    (logs.log_table, logs.LOG_TABLE_SQL),
    (logs.log_level_counts, logs.LOG_LEVEL_COUNTS_SQL),
    (logs.log_top_level, logs.LOG_TOP_LEVEL_SQL),
    (logs.log_top_errors, logs.LOG_TOP_ERRORS_SQL),
    (logs.log_top_errors_daily, logs.LOG_TOP_ERRORS_DAILY_SQL),
    (logs.log_error_traces, logs.LOG_ERROR_TRACES_SQL),
    (profiling.table_info, profiling.TABLE_INFO_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    (profiling.duplicate_key_audit, profiling.DUPLICATE_KEY_AUDIT_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.min_max_sum, profiling.MIN_MAX_SUM_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    (relational.select_columns, relational.SELECT_COLUMNS_SQL),
    (relational.rename_columns, relational.RENAME_COLUMNS_SQL),
    (relational.map_and_cast, relational.MAP_AND_CAST_SQL),
    (relational.filter_compare, relational.FILTER_COMPARE_SQL),
    (relational.filter_expression, relational.FILTER_EXPRESSION_SQL),
    (relational.filter_not_null, relational.FILTER_NOT_NULL_SQL),
    (relational.head_rows, relational.HEAD_ROWS_SQL),
    (relational.sort_rows, relational.SORT_ROWS_SQL),
    (relational.sort_by_expression, relational.SORT_BY_EXPRESSION_SQL),
    (relational.join_inner, relational.JOIN_INNER_SQL),
    (relational.join_semi_lookup, relational.JOIN_SEMI_LOOKUP_SQL),
    (relational.join_anti_remove, relational.JOIN_ANTI_REMOVE_SQL),
    (relational.group_count, relational.GROUP_COUNT_SQL),
    (relational.count_by_month_status, relational.COUNT_BY_MONTH_STATUS_SQL),
    (relational.pivot_count, relational.PIVOT_COUNT_SQL),
    (relational.group_sum, relational.GROUP_SUM_SQL),
    (relational.group_collect, relational.GROUP_COLLECT_SQL),
    (relational.group_collect_pages, relational.GROUP_COLLECT_PAGES_SQL),
    (relational.append_rows, relational.APPEND_ROWS_SQL),
    (relational.set_difference, relational.SET_DIFFERENCE_SQL),
    (relational.set_union, relational.SET_UNION_SQL),
    (relational.set_intersection, relational.SET_INTERSECTION_SQL),
    (sales.revenue_by_region_month, sales.REVENUE_BY_REGION_MONTH_SQL),
    (sales.derive_sales_metrics, sales.DERIVE_SALES_METRICS_SQL),
    (sales.validate_sales_rows, sales.VALIDATE_SALES_ROWS_SQL),
    (
        streams.stream_revenue_by_region_month,
        streams.STREAM_REVENUE_BY_REGION_MONTH_SQL,
    ),
    (streams.stream_log_hourly_levels, streams.STREAM_LOG_HOURLY_LEVELS_SQL),
    (streams.stream_ledger_overdraft, streams.STREAM_LEDGER_OVERDRAFT_SQL),
    (streams.stream_lending_state, streams.STREAM_LENDING_STATE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    path = get_data_dir(request.param)
    if request.param == "odd" and not Path(path).is_dir():
        pytest.skip("there is no data set with extra nulls and repeats")
    return path


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_sort_rows_returns_rows_in_order(spark, data_dir):
    sort_keys = [
        (row[2] is None, row[2] or 0, -row[0])
        for row in to_rows(relational.sort_rows(spark, data_dir))
    ]
    assert sort_keys == sorted(sort_keys)


def test_filter_expression_accepts_custom_condition(spark, data_dir):
    condition = (
        "(order_status = 'PLACED' OR order_status = 'SHIPPED') AND customer_id IS NULL"
    )
    filtered_df = relational.filter_expression(spark, data_dir, condition)
    assert_matches_sql(
        filtered_df, data_dir, f"SELECT * FROM shop_orders WHERE {condition}"
    )


def test_reverse_words(spark, data_dir):
    documents = to_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    expected = [(doc_id, *models.reversed_words(text)) for doc_id, text in documents]
    assert_rows(expressions.reverse_words(spark, data_dir), expected)


def test_json_queries(spark, data_dir):
    messages = to_rows(run_sql(data_dir, "SELECT message_id, body FROM order_messages"))
    expected_fields = [
        (message_id, *models.expected_message_fields(body))
        for message_id, body in messages
    ]
    expected_elements = [
        (message_id, *models.expected_message_elements(body))
        for message_id, body in messages
    ]
    assert_rows(expressions.json_object_fields(spark, data_dir), expected_fields)
    assert_rows(expressions.json_array_elements(spark, data_dir), expected_elements)


def test_dynamic_pivot_preserves_all_counts(spark, data_dir):
    pivot_df = relational.pivot_found_columns(spark, data_dir)
    statuses = [field.metadata["value"] for field in pivot_df.schema.fields[1:]]
    cells = {
        (month, status, count)
        for month, *counts in to_rows(pivot_df)
        for status, count in zip(statuses, counts, strict=True)
        if count is not None
    }
    assert cells == set(
        to_rows(run_sql(data_dir, relational.COUNT_BY_MONTH_STATUS_SQL))
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"""
        WITH {sql.TYPED_FEED_CTE} SELECT region, list(sales ORDER BY sales) FROM typed WHERE sales IS NOT NULL GROUP BY ALL
    """
    sales_by_region = dict(to_rows(run_sql(data_dir, statement)))
    estimates = to_rows(profiling.approx_quartiles(spark, data_dir))
    assert len(estimates) == len(sales_by_region)
    for region, count, min_value, *quartiles, max_value in estimates:
        values = sales_by_region[region]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_approx_distinct_counts_are_within_two_percent(spark, data_dir):
    statement = f"""
        WITH {sql.TYPED_FEED_CTE}
        SELECT region, year(order_date), count(*), count(DISTINCT order_id), count(DISTINCT customer_name)
        FROM typed WHERE row_id IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2:] for row in to_rows(run_sql(data_dir, statement))}
    estimates = {
        row[:2]: row[2:]
        for row in to_rows(profiling.approx_order_counts(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[group_key][0] == row_count
        assert estimates[group_key][1:] == pytest.approx(
            distinct_counts, rel=0.02, abs=1
        )
