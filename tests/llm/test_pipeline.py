"""End-to-end tests from documents to packed sequences. Texts are synthetic; "blarg" is a placeholder for abuse."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.session import materialize
from tests.llm.samples import (
    replace_random_words,
    generate_words,
    make_edge_case_documents,
    generate_sentence,
)
from tests.support import to_rows

PASSAGE = generate_sentence(60, "passage")
ITEM = generate_sentence(12, "item")
ORIGINAL = generate_words(200, "original")
CLEAN_DOCS = [(doc_id, generate_sentence(50, doc_id)) for doc_id in range(100)] + [
    (200, " ".join(ORIGINAL))
]
TOXIC_DOCS = [
    (doc_id, f"{generate_sentence(50, doc_id)} blarg") for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    (201, " ".join(ORIGINAL)),
    (202, " ".join(replace_random_words(ORIGINAL, 2, 1))),
]
SHARED_PASSAGE_DOCS = [
    (300, f"{generate_sentence(50, 300)}\n{PASSAGE}"),
    (301, f"{PASSAGE} {generate_sentence(50, 301)}"),
    (302, PASSAGE),
]
CONTAMINATED_DOCS = [
    (400, f"{generate_sentence(50, 400)} {ITEM} {generate_sentence(50, 401)}")
]


@pytest.fixture(scope="module")
def folder(documents, table, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            *SHARED_PASSAGE_DOCS,
            *CONTAMINATED_DOCS,
            *make_edge_case_documents(),
        ]
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[5:]
    ]
    table("doc_id long, toxic int", labels).write.parquet(f"{path}/labels.parquet")
    table("item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_makes_only_expected_changes(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_diffs = {
        "toxicity": (TOXIC_DOCS, []),
        "near_dedup": ([*DUPLICATE_DOCS, (9008, generate_sentence(60, "twice"))], []),
        "substring_dedup": (
            SHARED_PASSAGE_DOCS,
            [(300, generate_sentence(50, 300)), (301, generate_sentence(50, 301))],
        ),
        "decontamination": (CONTAMINATED_DOCS, []),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder), name)
        before, after = (
            Counter(to_rows(df.select("doc_id", "text"))) for df in (docs_df, result_df)
        )
        assert (before - after, after - before) == tuple(
            map(Counter, expected_diffs[name])
        ), name
        assert (
            result_df.schema == docs_df.schema
            and result_df.filter(
                "NOT n_chars <=> length(text) OR key <> 'extra'"
            ).isEmpty()
        )
        docs_df = result_df
    packed_df = corpus_pipeline.run(spark, folder).filter("start = 0")
    assert Counter(to_rows(packed_df.select("doc_id"))) == Counter(
        to_rows(docs_df.select("doc_id"))
    )


def test_each_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [
        stage(spark, empty_df, folder).collect() for _, stage in corpus_pipeline.STAGES
    ] == [[]] * 5
