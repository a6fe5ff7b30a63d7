"""Tests for cluster execution: task retries do not change results, and SQL-only operators use no Python workers."""

import pickle
import re

import pytest
from pyspark.sql import DataFrameWriter

from millrace.llm import queries
from millrace.llm.near_dedup import near_duplicate_groups
from millrace.llm.packing import tokenize_and_split, pack_pieces
from millrace.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import DOCUMENT_SCHEMA, replace_random_words, generate_words
from tests.support import assert_rows, get_data_dir, get_executed_plan, to_rows
from tests.test_scale import fail_first_attempt

JOBS = {
    "near-dedup": near_duplicate_groups,
    "substring dedup": remove_repeated_substrings,
    "packing": lambda docs: pack_pieces(
        tokenize_and_split(docs, queries.get_tokenizer_path(), 2, by_word=True)
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_results(table, job):
    docs = table(
        DOCUMENT_SCHEMA,
        [
            (
                doc_id,
                " ".join(
                    replace_random_words(generate_words(150, doc_id % 5), 2, doc_id)
                ),
            )
            for doc_id in range(40)
        ],
    )
    assert_rows(JOBS[job](fail_first_attempt(docs)), to_rows(JOBS[job](docs)))


def test_broadcast_vocabulary_does_not_require_millrace_on_executors(
    spark, table, monkeypatch
):
    payloads = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(pickle.dumps(value)),
    )
    tokenize_and_split(table(DOCUMENT_SCHEMA, []), queries.get_tokenizer_path(), 2)
    assert payloads and not any(b"millrace" in payload for payload in payloads)


@pytest.mark.parametrize("query", [queries.chat_formatting, queries.benchmark_leaks])
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(query(spark, get_data_dir("sf0.001"))))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
