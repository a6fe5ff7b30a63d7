"""End-to-end tests for the batch sales jobs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from millrace.plans import sales
from millrace.plans.sales_feed import HEADERS, COLUMN_NAMES
from millrace.sources.delimited import read_csv
from tests.samples import make_sales_record, write_csv_file
from tests.support import assert_rows, to_rows

# Synthetic records, several of them intentionally malformed.
RECORDS = [
    make_sales_record(
        1, "1/5/2022", sales="1.0", profit="0.00125", product_name='tray 11", blue'
    ),
    make_sales_record(
        1, "01/31/2022", sales="0.005", profit="-1", product_base_margin="0.4"
    ),
    make_sales_record(2, "2/30/2022", sales="0", profit="0", order_id=2**63 - 1),
    make_sales_record(
        3, None, sales="1,204.50", order_id=2**63 - 1, customer_name=" Padded\\"
    ),
    make_sales_record("#REF!", "3/1/2023"),
    make_sales_record(None, "3/1/2023"),
]


def test_sales_etl_is_idempotent(spark, tmp_path):
    input_path = write_csv_file(tmp_path / "raw.csv", RECORDS)
    output_dir = tmp_path / "out"
    for _ in range(2):
        result = sales.run_sales_etl(spark, input_path, str(output_dir))
        assert (
            result.raw_rows,
            result.cleaned_rows,
            result.dropped_rows,
            result.derived_rows,
        ) == (6, 4, 2, 4)
        expected_revenue = [
            ("North", 2022, 1, 1.01, -1.0, 1, Decimal(140)),
            ("North", None, None, 0.0, 0.0, 1, Decimal(2**64 - 2)),
        ]
        assert_rows(result.revenue, expected_revenue)
        for name, count in {
            "cleaned_sales": 4,
            "derived_sales": 4,
            "revenue_by_region_month": 2,
        }.items():
            df = spark.read.parquet(f"{output_dir}/{name}.parquet")
            csv_df = read_csv(spark, f"{output_dir}/{name}_csv")
            assert (df.count(), csv_df.count(), csv_df.columns) == (
                count,
                count,
                df.columns,
            )

    derived_df = spark.read.parquet(f"{output_dir}/derived_sales.parquet")
    assert derived_df.columns[-6:-4] == ["order_date", "ship_date"]
    assert_rows(
        derived_df.select(
            "order_date",
            "product_name",
            "product_base_margin",
            "profit_margin_pct",
            "is_profitable",
        ),
        [
            (date(2022, 1, 5), 'tray 11", blue', 0.0, 0.13, True),
            (date(2022, 1, 31), None, 0.4, -20000.0, False),
            (None, None, 0.0, None, False),
            (None, None, 0.0, None, None),
        ],
    )
    assert to_rows(
        sales.compute_stage_counts(sales.read_typed_sales(spark, input_path))
    ) == [(6, 4, 2, 4)]


def test_empty_input_produces_empty_tables(spark, tmp_path):
    result = sales.run_sales_etl(
        spark, write_csv_file(tmp_path / "raw.csv", [], None), str(tmp_path / "out")
    )
    assert (result.raw_rows, result.derived_rows, result.revenue.count()) == (0, 0, 0)


def test_failure_is_logged_and_raised(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        sales.run_sales_etl(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))
    assert "the sales job failed" in caplog.text and not (tmp_path / "out").exists()


def test_split_by_year_overwrites_partitions_and_preserves_all_fields(spark, tmp_path):
    output = tmp_path / "years"
    sales.split_by_year(
        spark,
        write_csv_file(tmp_path / "old.csv", [make_sales_record(9, "1/1/1999")]),
        str(output),
    )
    counts = sales.split_by_year(
        spark, write_csv_file(tmp_path / "raw.csv", RECORDS), str(output)
    )
    assert counts == {2022: 2, 2023: 2, None: 2}
    years = [2022, 2022, None, None, 2023, 2023]
    assert_rows(
        sales.read_year_partitions(spark, str(output)),
        [(y, *r) for y, r in zip(years, RECORDS, strict=True)],
    )
    assert all(
        part_file.read_text().startswith(",".join(HEADERS) + "\n")
        for part_file in output.glob("*/*.csv")
    )


def test_bad_records_are_quarantined_with_all_fields(spark, table, tmp_path):
    schema = "record_no int, " + ", ".join(f"{name} string" for name in COLUMN_NAMES)
    raw_df = table(
        schema, [(record_no, *record) for record_no, record in enumerate(RECORDS)]
    )
    expected_errors = [
        (2, "order_date", "unreadable", "2/30/2022"),
        (3, "order_date", "missing", None),
        (3, "sales", "unreadable", "1,204.50"),
        (4, "row_id", "unreadable", "#REF!"),
        (5, "row_id", "missing", None),
    ]
    assert_rows(sales.quarantine_bad_records(raw_df, str(tmp_path)), expected_errors)
    assert_rows(spark.read.parquet(str(tmp_path)).select(*COLUMN_NAMES), RECORDS[2:])
