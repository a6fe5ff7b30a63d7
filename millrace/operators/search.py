"""Substring search over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import column
from millrace.session import create_small_dataframe


def find_first_matches(
    df: DataFrame, text_col: str, terms: Sequence[str], order_by: str
) -> DataFrame:
    """For each term, return the first row whose ``text_col`` contains it literally, or nulls if no row matches.

    All terms are searched in a single scan, and each task shuffles only its first match per term.
    """
    distinct_terms = list(dict.fromkeys(terms))
    matched_terms = F.filter(
        F.lit(distinct_terms).cast("array<string>"),
        lambda term: column(text_col).contains(term),
    )
    matches_df = df.select(
        F.explode(matched_terms).alias("term"), F.struct("*").alias("row")
    )
    first_matches_df = matches_df.groupBy("term").agg(
        F.min_by("row", F.col("row")[order_by]).alias("row")
    )
    terms_df = create_small_dataframe(
        df.sparkSession, [(term,) for term in distinct_terms], "term string"
    )
    return terms_df.join(first_matches_df, "term", "left").select("term", "row.*")
