"""End-to-end CLI tests that run every job on small synthetic files."""

import json
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from millrace import cli
from millrace.commands import COMMANDS
from millrace.plans.database_loads import GAME_COLUMNS
from tests.samples import (
    ACCOUNT_SCHEMA,
    BOOK_SCHEMA,
    LOAN_EVENT_SCHEMA,
    START_TIME,
    TXN_SCHEMA,
    make_account,
    make_sales_record,
    make_txn,
    write_csv_file,
)
from tests.support import assert_rows


@pytest.fixture
def printed(spark, capsys):
    """Provide a function that runs a job and returns its stdout."""

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


@pytest.fixture
def saved(spark, printed, tmp_path_factory):
    """Provide a function that runs a job with ``--save`` and returns the output as a DataFrame."""

    def run(*args):
        path = tmp_path_factory.mktemp("saved") / "result"
        printed(*args, "--save", path)
        return spark.read.parquet(str(path))

    return run


@pytest.fixture
def landing(tmp_path):
    first_batch = [make_sales_record(1, "1/5/2022"), make_sales_record("x", "1/6/2022")]
    write_csv_file(
        tmp_path / "landing/a.csv", first_batch, landed_at=datetime(2025, 1, 1, 9)
    )
    write_csv_file(
        tmp_path / "landing/b.csv",
        [make_sales_record(2, "2/5/2023")],
        landed_at=datetime(2025, 1, 1, 10),
    )
    return tmp_path / "landing"


def test_parser_lists_all_commands_and_rejects_invalid_timestamp(capsys):
    help_text = cli.build_parser().format_help()
    assert all(command.__name__.replace("_", "-") in help_text for command in COMMANDS)
    with pytest.raises(SystemExit):
        cli.main(["rescan", "landing", "warehouse", "--run-time", "noon"])
    assert "noon" in capsys.readouterr().err


def test_sales_jobs(printed, saved, landing, tmp_path):
    assert printed("sales-etl", landing, tmp_path / "out").count("North") == 2
    assert "2022: 2" in printed("split-sales", landing, tmp_path / "years")
    assert_rows(
        saved("check-sales", landing, tmp_path / "bad"),
        [("a.csv", "row_id", "unreadable", "x")],
    )
    revenue_df = saved("follow-revenue", landing, tmp_path / "live")
    assert_rows(
        revenue_df.select("order_year", "total_sales"), [(2022, 10.0), (2023, 10.0)]
    )


def test_load_jobs(printed, saved, landing, tmp_path):
    warehouse = tmp_path / "warehouse"
    assert_rows(
        saved("check-landing", landing, "a.csv", "c.csv"),
        [("a.csv", "ready", 2), ("c.csv", "missing", None)],
    )
    assert (
        saved("load-history", warehouse).count()
        == saved("refresh-revenue", warehouse).count()
        == 0
    )
    assert "inserted_rows=1" in printed("load-file", landing, "a.csv", warehouse)
    assert "inserted_rows=0" in printed(
        "rescan", landing, warehouse, "--run-time", "2025-01-01T09:06"
    )
    history_df = saved("follow-landing", landing, warehouse).select(
        "file_name", "inserted_rows"
    )
    assert_rows(history_df, [("a.csv", 1), ("*.csv", 0), ("b.csv", 1)])
    assert_rows(saved("recover-late-rows", warehouse), [("kept", 2)])
    assert "inserted_rows=2" in printed(
        "load-backlog", landing, tmp_path / "second warehouse"
    )
    assert_rows(
        saved("refresh-revenue", warehouse).select("order_year", "total_sales"),
        [(2022, 10.0), (2023, 10.0)],
    )


def test_database_jobs(printed, saved, tmp_path, jdbc_url):
    url = jdbc_url
    validation_dir = tmp_path / "checked"
    scores_path = write_csv_file(
        tmp_path / "scores.csv",
        [["a", "1"], ["b", ""], ["c", "4"]],
        ["Team Name", "Goals"],
    )
    profile_df = saved("profile-csv", scores_path).select(
        "column_name", "data_type", "non_null_count", "p50"
    )
    assert_rows(
        profile_df, [("Team Name", "string", 3, None), ("Goals", "int", 2, 2.5)]
    )
    assert (
        printed("load-csv", scores_path, url, "scores", validation_dir, "--columns", "")
        == "3\n"
    )
    result_df = saved(
        "query-database",
        url,
        'SELECT * FROM scores WHERE "goals" < 4',
        "--split-by",
        "goals",
    )
    assert_rows(result_df, [("a", 1), ("b", 0)])

    with zipfile.ZipFile(tmp_path / "games.zip", "w") as archive:
        archive.writestr(
            "games.csv", ",".join(GAME_COLUMNS) + ("\nTide" + "," * 12) * 2
        )
    assert_rows(
        saved("profile-archives", tmp_path / "games.zip")
        .select("duplicate_rows")
        .distinct(),
        [(1,)],
    )
    assert (
        printed(
            "load-archives",
            tmp_path / "games.zip",
            url,
            "games",
            validation_dir,
            "--chunk-size",
            5,
        )
        == "1\n"
    )


def test_shop_jobs(spark, printed, saved, tmp_path):
    columns_by_dataset = {
        "orders": ["order_id", "order_date", "customer_id", "order_status"],
        "customers": ["customer_id", "customer_fname", "customer_state"],
    }
    schemas = {
        dataset: [
            {"column_name": name, "column_position": position}
            for position, name in enumerate(names)
        ]
        for dataset, names in columns_by_dataset.items()
    }
    registry_path = tmp_path / "registry.json"
    registry_path.write_text(json.dumps(schemas))
    orders_path = write_csv_file(
        tmp_path / "orders.csv",
        [[1, "2024-01-05", 7, "CLOSED"], [2, "", 7, "PLACED"]],
        None,
    )
    customers_path = write_csv_file(
        tmp_path / "customers.csv", [[7, "Ila", "NV"]], None
    )
    assert (
        printed("export-orders", orders_path, registry_path, tmp_path / "out")
        == "done\n"
    )
    assert spark.read.json(str(tmp_path / "out/orders_json")).count() == 2
    summary_df = saved(
        "summarize-customers",
        customers_path,
        orders_path,
        registry_path,
        tmp_path / "summary",
    )
    assert_rows(
        summary_df.select("customer_fname", "order_count", "closed_or_held"),
        [("Ila", 2, 1)],
    )


def test_log_jobs(saved, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "app.log").write_text(
        "2025-03-02 06:10:00 ERROR disk full\njunk\n2025-03-02 06:40:00 INFO ok\n"
    )
    assert_rows(
        saved("log-report", log_dir), [(3, 1, 1, 0, 1, "ERROR", "disk full", 1)]
    )
    assert_rows(
        saved("follow-logs", log_dir, tmp_path / "live").select("level", "entries"),
        [("ERROR", 1), ("INFO", 1)],
    )
    backfill_args = [
        "2025-03-02T06:06",
        "2025-03-02T07:06",
        "--window-minutes",
        30,
        "--run-no",
        4,
    ]
    expected_windows = [
        (datetime(2025, 3, 2, 6, 6), 1, 1, 4),
        (datetime(2025, 3, 2, 6, 36), 1, 0, 4),
    ]
    assert_rows(
        saved("backfill-logs", log_dir, tmp_path / "store", *backfill_args),
        expected_windows,
    )


def test_ledger_jobs(table, saved, tmp_path):
    accounts, requests, books, events = (
        tmp_path / name for name in ("accounts", "requests", "books", "events")
    )
    table(ACCOUNT_SCHEMA, [make_account(1, 100, kind="savings")]).write.parquet(
        str(accounts)
    )
    table(
        TXN_SCHEMA, [make_txn(1, 1, "deposit", 50), make_txn(2, 1, "withdraw", 700)]
    ).write.parquet(str(requests))
    table(BOOK_SCHEMA, [(1, "978", "Tide", "Oru", True)]).write.parquet(str(books))
    table(LOAN_EVENT_SCHEMA, [(1, 1, 7, "borrow", START_TIME)]).write.parquet(
        str(events)
    )

    statements_df = saved("close-period", accounts, requests, tmp_path / "closed")
    assert_rows(statements_df.select("closing_balance"), [(Decimal("-561.00"),)])
    balances_df = saved("follow-ledger", accounts, requests, tmp_path / "ledger")
    assert_rows(balances_df.select("balance", "refused_count"), [(150, 1)])
    assert_rows(
        saved("publish-catalog", books, events, tmp_path / "catalog").drop("label"),
        [(1, 7, False)],
    )
    assert_rows(
        saved("list-holdings", books, events),
        [(7, 1, 1, START_TIME, "Tide", "Oru", "978")],
    )
    assert_rows(
        saved("follow-lending", books, events, tmp_path / "lending"),
        [(1, 7, START_TIME, 1, 0)],
    )
