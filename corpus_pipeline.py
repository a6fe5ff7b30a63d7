"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, whatever their names, and passes clean
documents through unchanged. Rows are not dropped for null, empty or very long text, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus import temp_column_name
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.packing import tokenize_and_split, pack_pieces
from millrace.llm.queries import (
    END_OF_DOCUMENT_ID,
    get_tokenizer_path,
    load_training_labels,
)
from millrace.llm.substring_dedup import remove_repeated_substrings
from millrace.llm.toxicity import drop_toxic, fit_toxicity
from millrace.session import materialize
from millrace.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus. Rows are scored independently."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no id or no words are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated substring of 35 or more words, and drop documents that lose all their words.

    Duplicate rows count as repeats of each other. ``n_chars`` is recomputed when the text changes.
    """
    report_col = temp_column_name()
    deduped_df = remove_repeated_substrings(docs, window_words=35, report=report_col)
    n_words = F.col(report_col)["n_words"]
    n_removed = F.col(report_col)["n_removed"]
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(n_removed > 0, length).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter((n_removed == 0) | (n_removed < n_words)).drop(report_col)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the resulting pieces, with their token ``ids``, into 4096-token sequences."""
    return pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(), END_OF_DOCUMENT_ID, by_word=True)
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
