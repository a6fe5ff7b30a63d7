"""Queries that drop, fill, scale, standardize and validate data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import iso_date, slash_date
from millrace.operators import columns, imputation, missing
from millrace.operators.ordered import fill_gaps, nulls_last
from millrace.operators.relational import union_by_name
from millrace.operators.validation import tag_failures
from millrace.plans import bank, shop
from millrace.plans.database_loads import GAME_COLUMNS
from millrace.plans.sales_feed import FIELDS, COLUMN_NAMES
from millrace.queries import sql
from millrace.session import create_scratch_dir
from millrace.sinks.files import write_complete_columns
from millrace.sources.tables import read_table

SCORE_AND_SALES = ["critic_score", "total_sales"]
CUSTOMER_ATTRIBUTES = ["ship_mode", "province", "customer_segment"]
CUSTOMER_COLUMNS = [
    f"customer_{part}"
    for part in "id fname lname email password street city state zipcode".split()
]
TRAINING_CUTOFF_DATE = "2020-01-01"

NON_NULL_COUNT_EXPR = " + ".join(f"({name} IS NOT NULL)::INT" for name in GAME_COLUMNS)


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_catalog").select("line_no", *GAME_COLUMNS)


def dropna_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop games with a missing value in any data column."""
    return missing.drop_incomplete_rows(_read_games(spark, data_dir), GAME_COLUMNS)


DROPNA_ANY_SQL = f"WITH {sql.GAMES_CTE} SELECT * FROM games WHERE {NON_NULL_COUNT_EXPR} = {len(GAME_COLUMNS)}"


def dropna_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop games with missing values in all data columns."""
    return missing.drop_incomplete_rows(
        _read_games(spark, data_dir), GAME_COLUMNS, how="all"
    )


DROPNA_ALL_SQL = (
    f"WITH {sql.GAMES_CTE} SELECT * FROM games WHERE {NON_NULL_COUNT_EXPR} > 0"
)


def dropna_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop games that are missing a critic score or total sales."""
    return missing.drop_incomplete_rows(_read_games(spark, data_dir), SCORE_AND_SALES)


DROPNA_SUBSET_SQL = f"WITH {sql.GAMES_CTE} SELECT * FROM games WHERE critic_score IS NOT NULL AND total_sales IS NOT NULL"


def dropna_thresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop games with fewer than two populated data columns."""
    return missing.drop_incomplete_rows(
        _read_games(spark, data_dir), GAME_COLUMNS, min_values=2
    )


DROPNA_THRESH_SQL = (
    f"WITH {sql.GAMES_CTE} SELECT * FROM games WHERE {NON_NULL_COUNT_EXPR} >= 2"
)


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers without the columns that contain nulls, and report which columns were kept."""
    customers = read_table(spark, data_dir, "shop_customers")
    return write_complete_columns(
        customers, f"{create_scratch_dir(spark, 'customers')}/complete"
    )


DROP_NULL_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, count(*) - count({name}) AS null_count,
               count(*) = count({name}) AS kept FROM shop_customers"""
    for position, name in enumerate(CUSTOMER_COLUMNS, start=1)
)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales records across all source files."""
    return read_table(spark, data_dir, "order_feed").select(*COLUMN_NAMES).distinct()


DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {', '.join(COLUMN_NAMES)} FROM order_feed"


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing tournament values with zero, including in string columns."""
    return missing.fill_constant(read_table(spark, data_dir, "tournaments"), 0)


FILL_CONSTANT_SQL = f"""
SELECT coalesce(cup_year, 0) AS cup_year, coalesce(host_country, '0') AS host_country, coalesce(winner, '0') AS winner,
       coalesce(runners_up, '0') AS runners_up, coalesce(third, '0') AS third, coalesce(fourth, '0') AS fourth,
       coalesce({sql.nan_to_null("goals_scored")}, 0) AS goals_scored, coalesce(qualified_teams, 0) AS qualified_teams,
       coalesce(matches_played, 0) AS matches_played
FROM tournaments
"""


def fill_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing publishers and total sales with per-column defaults. Other columns are not filled."""
    return missing.fill_by_column(
        _read_games(spark, data_dir), {"publisher": "Unknown", "total_sales": 0}
    )


FILL_BY_COLUMN_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT * REPLACE (coalesce(publisher, 'Unknown') AS publisher, coalesce(total_sales, 0) AS total_sales) FROM games
"""


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing critic scores and total sales with the column mean."""
    games = _read_games(spark, data_dir).select("line_no", *SCORE_AND_SALES)
    return imputation.impute(
        games, {"critic_score": "score_filled", "total_sales": "sales_filled"}, "mean"
    )


FILL_MEAN_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT line_no, coalesce(g.critic_score, avg(g.critic_score) OVER ()) AS critic_score,
       coalesce(g.total_sales, avg(g.total_sales) OVER ()) AS total_sales,
       g.critic_score IS NULL AS score_filled, g.total_sales IS NULL AS sales_filled
FROM games g
"""


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales and profit amounts with the exact column median."""
    lines = columns.map_and_cast(
        read_table(spark, data_dir, "order_feed"), FIELDS, keep=["record_no"]
    )
    flag_columns = {"sales": "sales_filled", "profit": "profit_filled"}
    return imputation.impute(
        lines.select("record_no", *flag_columns), flag_columns, "median"
    )


FILL_MEDIAN_SQL = f"""
WITH {sql.TYPED_FEED_CTE}
SELECT record_no, coalesce(t.sales, (SELECT median(sales) FROM typed)) AS sales,
       coalesce(t.profit, (SELECT median(profit) FROM typed)) AS profit,
       t.sales IS NULL AS sales_filled, t.profit IS NULL AS profit_filled
FROM typed t
"""


def _directional_fill_sql(order_by: str) -> str:
    return ", ".join(
        f"last_value({name} IGNORE NULLS) OVER (ORDER BY {order_by}) AS {name}"
        for name in GAME_COLUMNS
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every game column in line number order."""
    return fill_gaps(_read_games(spark, data_dir), GAME_COLUMNS, order_by=["line_no"])


FILL_FORWARD_SQL = f"WITH {sql.GAMES_CTE} SELECT line_no, {_directional_fill_sql('line_no')} FROM games"


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill every game column in line number order."""
    return fill_gaps(
        _read_games(spark, data_dir),
        GAME_COLUMNS,
        order_by=["line_no"],
        direction="backward",
    )


FILL_BACKWARD_SQL = f"WITH {sql.GAMES_CTE} SELECT line_no, {_directional_fill_sql('line_no DESC')} FROM games"


def fill_gaps_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, ship mode, province and segment for each customer."""
    output_columns = ["record_no", "customer_name", *CUSTOMER_ATTRIBUTES]
    lines = read_table(spark, data_dir, "order_feed").select(
        *output_columns, slash_date("order_date").alias("order_date")
    )
    order_by = [*nulls_last("order_date"), "record_no"]
    return fill_gaps(
        lines, CUSTOMER_ATTRIBUTES, order_by, keys=["customer_name"], direction="both"
    ).select(*output_columns)


def _forward_backward_fill_sql(name: str) -> str:
    return f"coalesce(last_value({name} IGNORE NULLS) OVER back, first_value({name} IGNORE NULLS) OVER ahead) AS {name}"


FILL_GAPS_BY_CUSTOMER_SQL = f"""
SELECT record_no, customer_name, {", ".join(map(_forward_backward_fill_sql, CUSTOMER_ATTRIBUTES))}
FROM (SELECT *, {sql.parse_slash_date("order_date")} AS day, CASE WHEN customer_name IS NULL THEN record_no END AS alone
      FROM order_feed)
WINDOW back AS (PARTITION BY customer_name, alone ORDER BY day NULLS LAST, record_no),
       ahead AS (back ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale critic scores and total sales to [0, 1], keeping the original columns."""
    games = _read_games(spark, data_dir).select("line_no", *SCORE_AND_SALES)
    return imputation.minmax_scale(games, SCORE_AND_SALES, suffix="_scaled")


def _minmax_scale_sql(value_expr: str, name: str, rows: str) -> str:
    min_expr = f"(SELECT min({name}) FROM {rows})"
    max_expr = f"(SELECT max({name}) FROM {rows})"
    return f"CASE WHEN {min_expr} = {max_expr} THEN {value_expr} * 0 ELSE ({value_expr} - {min_expr}) / ({max_expr} - {min_expr}) END"


MINMAX_SCALE_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT line_no, critic_score, total_sales, {_minmax_scale_sql("critic_score", "critic_score", "games")} AS critic_score_scaled,
       {_minmax_scale_sql("total_sales", "total_sales", "games")} AS total_sales_scaled
FROM games
"""


def impute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute critic scores and total sales by lower median, mean and mode, keeping the original columns."""
    games = _read_games(spark, data_dir).select("line_no", *SCORE_AND_SALES)

    def impute_with_strategy(label: str, strategy: imputation.Strategy) -> DataFrame:
        fill_values = imputation.learn_fill_values(games, SCORE_AND_SALES, strategy)
        labelled = games.select(
            "line_no", F.lit(label).alias("strategy"), *SCORE_AND_SALES
        )
        return imputation.apply_fill_values(labelled, fill_values, suffix="_imputed")

    return union_by_name(
        impute_with_strategy("median", "lower_median"),
        impute_with_strategy("mean", "mean"),
        impute_with_strategy("mode", "mode"),
    )


def _lower_median_sql(name: str, rows: str) -> str:
    return f"(SELECT list_sort(list({name}))[(count(*) + 1) // 2] FROM {rows} WHERE {name} IS NOT NULL)"


def _impute_sql(name: str) -> str:
    mode_expr = f"(SELECT {name} FROM games WHERE {name} IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, {name} LIMIT 1)"
    return f"""coalesce({name}, CASE strategy WHEN 'median' THEN {_lower_median_sql(name, "games")}
        WHEN 'mean' THEN (SELECT avg({name}) FROM games) ELSE {mode_expr} END) AS {name}_imputed"""


IMPUTE_COLUMNS_SQL = f"""
WITH {sql.GAMES_CTE}
SELECT line_no, strategy, critic_score, total_sales, {_impute_sql("critic_score")}, {_impute_sql("total_sales")}
FROM (SELECT *, unnest(['median', 'mean', 'mode']) AS strategy FROM games)
"""


def fit_apply_impute_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale all games with a saved preprocessor fitted only on games released before the cutoff."""
    is_training = (
        iso_date("release_date") < F.lit(TRAINING_CUTOFF_DATE).cast("date")
    ).eqNullSafe(True)
    games = _read_games(spark, data_dir).select(
        "line_no", is_training.alias("is_training"), *SCORE_AND_SALES
    )
    path = f"{create_scratch_dir(spark, 'games')}/preparation"
    imputation.Preprocessor.fit(games.filter("is_training"), SCORE_AND_SALES).save(
        spark, path
    )
    return imputation.Preprocessor.load(spark, path).apply(games).drop(*SCORE_AND_SALES)


def _impute_and_scale_sql(name: str) -> str:
    imputed_expr = f"coalesce({name}, {_lower_median_sql(name, 'training')})"
    return f"{_minmax_scale_sql(imputed_expr, name, 'training')} AS {name}_prepared"


FIT_APPLY_IMPUTE_SCALE_SQL = f"""
WITH {sql.GAMES_CTE},
marked AS (
    SELECT *, coalesce({sql.parse_iso_datetime("release_date", time="")} < '{TRAINING_CUTOFF_DATE}', false) AS is_training FROM games
),
training AS (SELECT * FROM marked WHERE is_training)
SELECT line_no, is_training, {_impute_and_scale_sql("critic_score")}, {_impute_and_scale_sql("total_sales")} FROM marked
"""


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase game titles, consoles and publishers."""
    return columns.standardize_text(
        _read_games(spark, data_dir).select("line_no", "title", "console", "publisher")
    )


STANDARDIZE_TEXT_SQL = f"""
SELECT line_no, lower({sql.strip("title")}) AS title, lower({sql.strip("console")}) AS console,
       lower({sql.strip("publisher")}) AS publisher
FROM game_catalog
"""


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bank account master data and list the failed rules for each account."""
    rate = F.coalesce("interest_rate", F.lit(bank.DEFAULT_INTEREST_RATE))
    rules = {
        "known_type": F.lower("account_type").isin("savings", "current"),
        "positive_opening": F.col("opening_balance") > 0,
        "rate_in_range": rate.between(0, bank.MAX_INTEREST_RATE),
    }
    tagged = tag_failures(read_table(spark, data_dir, "bank_accounts"), rules)
    return tagged.select("account_id", "failed_rules", "is_valid")


VALIDATE_ROWS_SQL = """
SELECT account_id, concat_ws(',',
           CASE WHEN lower(account_type) IN ('savings', 'current') THEN NULL ELSE 'known_type' END,
           CASE WHEN opening_balance > 0 THEN NULL ELSE 'positive_opening' END,
           CASE WHEN interest_rate NOT BETWEEN 0 AND 5 THEN 'rate_in_range' END) AS failed_rules,
       failed_rules = '' AS is_valid
FROM bank_accounts
"""


def validate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer emails, flag invalid ones and count the customers sharing each valid address."""
    return shop.validate_emails(read_table(spark, data_dir, "shop_customers"))


VALIDATE_CUSTOMER_EMAILS_SQL = f"""
SELECT customer_id, clean_email, coalesce(contains(clean_email, '@'), false) AS is_valid,
       CASE WHEN is_valid THEN min(customer_id) OVER same END AS first_customer_id,
       CASE WHEN is_valid THEN count(*) OVER same END AS sharing_count
FROM (SELECT customer_id, lower({sql.strip("customer_email")}) AS clean_email FROM shop_customers)
WINDOW same AS (PARTITION BY clean_email)
"""
