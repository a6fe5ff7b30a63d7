"""DuckDB expressions and CTEs shared by the queries' reference SQL."""

from millrace.plans.sales_feed import FIELDS

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CLOCK_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Build SQL that strictly parses an integer, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_decimal(expr: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that strictly parses a decimal number, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_slash_date(expr: str) -> str:
    """Build SQL that strictly parses an ``M/d/yyyy`` date, yielding null for invalid input."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {expr} NOT LIKE '%0000'"
    return f"CASE WHEN {format_check} THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"


def parse_iso_datetime(
    expr: str, data_type: str = "DATE", time: str = f"( {CLOCK_TIME_PATTERN})?"
) -> str:
    """Build SQL that strictly parses a ``yyyy-MM-dd`` date with a suffix matching the ``time`` regex."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time}') AND {expr} NOT LIKE '0000%'"
    return (
        f"CASE WHEN {format_check} THEN TRY_CAST({expr} AS TIMESTAMP)::{data_type} END"
    )


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def words(expr: str) -> str:
    """Build SQL that splits a string into whitespace-delimited tokens."""
    return f"regexp_extract_all({expr}, '[^{WHITESPACE_PATTERN[1:]}+')"


def nan_to_null(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def cast_field(expr: str, data_type: str) -> str:
    """Build SQL that casts a sales feed field to ``data_type``."""
    if data_type in ("int", "bigint"):
        return parse_integer(expr, data_type)
    return {
        "string": f"nullif({expr}, '')",
        "double": parse_decimal(expr),
        "date": parse_slash_date(expr),
    }[data_type]


# All sales feed records cast to their target types, plus sales and profit as exact decimals.
TYPED_FEED_CTE = f"""typed AS (
    SELECT record_no, file_name, {", ".join(f"{cast_field(f.name, f.data_type)} AS {f.name}" for f in FIELDS)},
           {parse_decimal("f.sales", "DECIMAL(30,12)")} AS exact_sales,
           {parse_decimal("f.profit", "DECIMAL(30,12)")} AS exact_profit
    FROM order_feed f
)"""

# Loadable files with their high-water marks, and whether the incremental load ingests, skips or rejects each record.
CLASSIFIED_FEED_CTE = f"""{TYPED_FEED_CTE},
runs AS (
    SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name)::INT AS run_no
    FROM landing_files WHERE landed_at IS NOT NULL AND file_name LIKE '%.csv'
),
usable AS (SELECT * FROM typed JOIN runs USING (file_name) WHERE row_id IS NOT NULL AND order_date IS NOT NULL),
marks AS (
    SELECT *, (SELECT max(order_date) FROM usable u WHERE u.run_no < r.run_no) AS mark_before,
              (SELECT max(order_date) FROM usable u WHERE u.run_no <= r.run_no) AS mark_after
    FROM runs r
),
classified AS (
    SELECT *, CASE WHEN row_id IS NULL OR order_date IS NULL THEN 'rejected'
                   WHEN order_date <= mark_before THEN 'skipped' ELSE 'taken' END AS disposition
    FROM typed JOIN marks USING (file_name)
)"""

# The game catalog's data columns with NaN replaced by null.
GAMES_CTE = f"""games AS (
    SELECT line_no, title, console, genre, publisher, developer,
           {nan_to_null("critic_score")} AS critic_score, {nan_to_null("total_sales")} AS total_sales,
           {nan_to_null("na_sales")} AS na_sales, {nan_to_null("jp_sales")} AS jp_sales,
           {nan_to_null("pal_sales")} AS pal_sales, {nan_to_null("other_sales")} AS other_sales, release_date, last_update
    FROM game_catalog
)"""

# Web shop orders with their parsed order date and month.
DATED_ORDERS_CTE = f"""dated AS (
    SELECT *, {parse_iso_datetime("order_date")} AS order_day, strftime(order_day, '%Y-%m') AS order_month FROM shop_orders
)"""

# Log lines parsed into timestamp, level and message. All three are null for a malformed line.
PARSED_LOG_CTE = f"""split AS (SELECT *, {words("log_line")} AS words FROM server_log),
timed AS (
    SELECT *, CASE WHEN len(words) >= 3 THEN {parse_iso_datetime("(words[1] || ' ' || words[2])", "TIMESTAMP")} END AS log_ts
    FROM split
),
parsed AS (
    SELECT *, CASE WHEN log_ts IS NOT NULL THEN words[3] END AS level,
              CASE WHEN log_ts IS NOT NULL THEN coalesce(array_to_string(words[4:], ' '), '') END AS message
    FROM timed
)"""
