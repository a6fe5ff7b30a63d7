"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import chat, packing, resampling, toxicity, url_filter
from millrace.llm.corpus import sample_labelled_docs
from millrace.llm.decontamination import find_contamination
from millrace.llm.line_cleaning import clean_lines
from millrace.llm.near_dedup import near_duplicate_groups
from millrace.llm.substring_dedup import remove_repeated_substrings
from millrace.llm.suffix_dedup import remove_repeated_passages
from millrace.llm.words import SPACE
from millrace.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TARGET_SAMPLE_ROWS = 50_000
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file used for packing. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are reserved for evaluation and never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _summarize_edits(edited: DataFrame) -> DataFrame:
    """Return the removal statistics from ``edit`` and a digest of the remaining text with whitespace normalised."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), rf"{SPACE}{{2,}}|[\x09-\x0D]", " "
        )
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return edited.select(
        "doc_id", "edit.n_words", "edit.n_removed", digest, "edit.spans"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping any that are snapshots of a longer conversation."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate passages of 50 or more words and report the edits to each document."""
    return _summarize_edits(
        remove_repeated_passages(
            read_table(spark, data_dir, "documents"), 50, report="edit"
        )
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(), END_OF_DOCUMENT_ID, by_word=True
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 35-word windows and report the edits to each document."""
    return _summarize_edits(
        remove_repeated_substrings(
            read_table(spark, data_dir, "documents"), 35, report="edit"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked. Pages are unlabelled, so blocklisted words in URLs serve as weak labels."""
    pages = read_table(spark, data_dir, "pages")
    segmented = url_filter.segment_urls(
        pages.select("page_id", "url"), url_filter.learn_lexicon(pages)
    )
    classified = url_filter.classify_urls(
        segmented,
        URL_RULES,
        url_filter.fit_url_model(segmented, url_filter.contains_any_token()),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_odds", "tokens"
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents similar to those labelled high quality, at the positive rate of the training labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir)
    target = sample_labelled_docs(
        docs, labels.filter("quality = 1"), "quality", TARGET_SAMPLE_ROWS
    )
    fraction = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()[0]
    return resampling.resample(
        resampling.compute_importance_weights(docs, target), fraction
    ).drop("text_hash")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line cleaning rules and return each document's quality counts, verdict and cleaned-text digest."""
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("cleaned_sha256", F.sha2("text", 256)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to the benchmark items it contains, either verbatim or with minor edits."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("text_hash")
