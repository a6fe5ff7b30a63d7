"""Jobs that load CSV files, zip archives and DataFrames into a SQL database."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from millrace import storage
from millrace.database import Database
from millrace.functions.common import column
from millrace.functions.parsing import parse_as_type, iso_date
from millrace.functions.text import standardize
from millrace.operators.columns import cast_columns, normalize_names, standardize_text
from millrace.operators.missing import empty_to_null, fill_constant, nan_to_null
from millrace.operators.profiling import completeness
from millrace.operators.validation import tag_failures
from millrace.session import working_tables
from millrace.sinks.files import write_with_quarantine
from millrace.sources.archives import read_zipped_csv
from millrace.sources.delimited import read_csv, with_inferred_types

# Schema of the tournament results table.
RESULTS_TABLE = """
    year int, host_country varchar(100), winner varchar(100), runners_up varchar(100), third varchar(100),
    fourth varchar(100), goals_scored double, qualified_teams int, matches_played int
"""

# Data columns of a game sales file, and the source-to-target column renames.
GAME_TEXT_COLUMNS = ["title", "console", "genre", "publisher", "developer"]
GAME_NUMERIC_COLUMNS = [
    "critic_score",
    "total_sales",
    "na_sales",
    "jp_sales",
    "pal_sales",
    "other_sales",
]
GAME_DATE_COLUMNS = ["release_date", "last_update"]
GAME_COLUMNS = [*GAME_TEXT_COLUMNS, *GAME_NUMERIC_COLUMNS, *GAME_DATE_COLUMNS]
GAME_RENAMES = {
    "title": "game_title",
    "na_sales": "namr_sales",
    "jp_sales": "japan_sales",
}

LOADED_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_fname",
    "customer_email",
    "customer_zipcode",
]


def _load_valid_rows(
    tagged_df: DataFrame,
    database: Database,
    table: str,
    quarantine_dir: str,
    chunk_size: int,
) -> int:
    validated_df = write_with_quarantine(tagged_df, quarantine_dir)
    return database.load(
        validated_df.filter("is_valid").drop("failed_rules", "is_valid"),
        table,
        chunk_size,
    )


def load_csv(
    database: Database,
    csv_path: str,
    table: str,
    quarantine_dir: str,
    schema_ddl: str | None = RESULTS_TABLE,
    chunk_size: int = 1000,
) -> int:
    """Append a CSV with a header row to ``table``, normalizing column names and filling missing values with zero.

    The table is created if absent, from ``schema_ddl`` or, if that is ``None``, from the inferred schema. Rows with
    a value that does not fit its target column are quarantined in ``quarantine_dir`` rather than truncated. A failed
    load leaves no rows behind, so it is safe to retry. Returns the number of rows loaded.
    """
    if not storage.list_files(database.spark, csv_path):
        raise FileNotFoundError(csv_path)
    schema = StructType.fromDDL(schema_ddl) if schema_ddl else StructType()
    # Skip type inference for string columns so that digit-only values keep their leading zeros.
    string_types = {
        field.name: "string"
        for field in schema
        if isinstance(field.dataType, VarcharType | StringType)
    }
    df = with_inferred_types(
        normalize_names(read_csv(database.spark, csv_path, multiline=True)),
        string_types,
    )

    shared_fields = [field for field in schema if field.name in df.columns]
    tagged_df = tag_failures(
        df,
        {
            f"{field.name}_fits": _fits_target_column(field, database)
            for field in shared_fields
        },
    )
    typed_df = cast_columns(
        tagged_df,
        {field.name: field.dataType.simpleString() for field in shared_fields}
        | string_types,
    )
    database.create_table_if_absent(table, schema or df.schema)
    return _load_valid_rows(
        fill_constant(typed_df, 0), database, table, quarantine_dir, chunk_size
    )


def _fits_target_column(target: StructField, database: Database) -> Column:
    """Check whether each value is null or can be stored in the target column without loss."""
    value = column(target.name)
    if isinstance(target.dataType, VarcharType):
        return value.isNull() | (F.length(value) <= target.dataType.length)
    if isinstance(target.dataType, IntegralType):
        return value.isNull() | (
            value.try_cast(target.dataType) == value.try_cast("double")
        )
    if (
        isinstance(target.dataType, DoubleType | FloatType)
        and not database.stores_infinity
    ):
        return value.isNull() | (F.abs(value.try_cast(target.dataType)) != math.inf)
    return value.isNull() | value.try_cast(target.dataType).isNotNull()


def load_declared(
    database: Database,
    rows: DataFrame,
    table: str,
    schema_ddl: str,
    quarantine_dir: str,
    chunk_size: int = 1000,
) -> int:
    """Append rows to ``table``, creating it from ``schema_ddl`` if absent. Rows that do not fit are quarantined."""
    schema = StructType.fromDDL(schema_ddl)
    tagged_df = tag_failures(
        rows,
        {
            f"{field.name}_fits": _fits_target_column(field, database)
            for field in schema
        },
    )
    database.create_table_if_absent(table, schema)
    return _load_valid_rows(tagged_df, database, table, quarantine_dir, chunk_size)


def load_archives(
    database: Database,
    archive_path: str,
    column_types: Mapping[str, str],
    renames: Mapping[str, str],
    rules: Mapping[str, Column],
    table: str,
    quarantine_dir: str,
    chunk_size: int = 1000,
) -> int:
    """Load any zipped CSV dataset into ``table`` in chunks, creating it if absent. Returns the number of rows loaded.

    ``column_types`` maps each header to keep to a type supported by :func:`millrace.functions.parsing.parse_as_type`.
    Fields are trimmed, lowercased and parsed, then rows are deduplicated. ``rules`` are evaluated after ``renames``,
    and rows that fail any rule are quarantined. Nothing is written if there is no archive or a header is missing.
    """
    raw_df = read_zipped_csv(database.spark, archive_path, list(column_types))
    typed_cols = [
        parse_as_type(standardize(name), dtype).alias(renames.get(name, name))
        for name, dtype in column_types.items()
    ]
    with working_tables(database.spark, "archives") as materialize:
        deduplicated_df = materialize(raw_df.select(*typed_cols).distinct())
        tagged_df = tag_failures(deduplicated_df, rules)
        database.create_table_if_absent(table, deduplicated_df.schema)
        return _load_valid_rows(tagged_df, database, table, quarantine_dir, chunk_size)


def read_game_archives(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the data columns of zipped game sales files, casting scores and sales to double."""
    return cast_columns(
        read_zipped_csv(spark, archive_path, GAME_COLUMNS),
        dict.fromkeys(GAME_NUMERIC_COLUMNS, "double"),
    )


def profile_game_archives(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count missing values per column and duplicate rows across all archives, before loading."""
    return completeness(read_game_archives(spark, archive_path))


def prepare_games(games: DataFrame) -> DataFrame:
    """Rename columns, standardize and deduplicate game rows, then tag them with the validation rules they fail."""
    standardized_df = nan_to_null(
        empty_to_null(standardize_text(games.withColumnsRenamed(GAME_RENAMES)))
    )
    deduplicated_df = standardized_df.withColumns(
        {name: iso_date(name) for name in GAME_DATE_COLUMNS}
    ).distinct()
    sales = F.col("total_sales")
    rules = {
        "has_title": F.col("game_title").isNotNull(),
        "sales_not_negative": sales.isNull() | (sales >= 0),
    }
    return tag_failures(deduplicated_df, rules)


def load_game_archives(
    database: Database,
    archive_path: str,
    table: str,
    quarantine_dir: str,
    chunk_size: int = 1000,
) -> int:
    """Load the valid, deduplicated games from all archives into ``table`` in chunks, creating it if absent.

    Raises ``FileNotFoundError`` before any write if there is no archive. Returns the number of rows loaded.
    """
    games = prepare_games(read_game_archives(database.spark, archive_path))
    database.create_table_if_absent(
        table, games.drop("failed_rules", "is_valid").schema
    )
    return _load_valid_rows(games, database, table, quarantine_dir, chunk_size)


def load_customers(
    database: Database,
    customers: DataFrame,
    table: str,
    run_no: int,
    chunk_size: int = 1000,
) -> int:
    """Append one run's customers to a table with a database-generated ``id``, creating the table if absent."""
    output_df = customers.select(
        F.lit(run_no).alias("run_no"), *LOADED_CUSTOMER_COLUMNS
    )
    return database.create_and_load(output_df, table, chunk_size, generated_key="id")
