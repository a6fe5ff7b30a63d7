"""Tests for the toxicity classifier. Sentences are synthetic; "blarg" and "zorpish" are placeholders for abuse."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import make_edge_case_documents, generate_sentence
from tests.support import assert_rows, get_data_dir, to_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased_corpus(documents, table):
    """Return documents and labels where one identity term appears in every toxic text but few non-toxic ones."""
    toxic = [
        f"{generate_sentence(8, i)} That muslim is {('blarg', 'zorpish')[i % 2]}!"
        for i in range(60)
    ]
    clean = [
        f"{generate_sentence(8, -i)} That {'muslim' if i < 3 else 'christian'} is here."
        for i in range(1, 300)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    edge_case_labels = [
        (None, 1),
        (9004, None),
        (9001, 0),
        (9008, 0),
        (9008, 0),
        (123_456, 1),
    ]
    return documents([*enumerate(toxic + clean), *make_edge_case_documents()]), table(
        LABEL_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(biased_corpus):
    return fit_toxicity(*biased_corpus)


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(
    biased_corpus, model
):
    texts = pa.array(
        [
            "My muslim friend.",
            "My christian friend.",
            "Blarg muslim!",
            "Blarg christian!",
        ]
    )
    baseline_scores = fit_toxicity(*biased_corpus, pairing=0).scores(texts)
    paired_scores = model.scores(texts)
    assert baseline_scores[0] > 10 * baseline_scores[1]
    assert (
        paired_scores[0] == pytest.approx(paired_scores[1], rel=0.2)
        and paired_scores[0] < 0.05
    )
    assert min(paired_scores[2:]) > 0.9


def test_detects_toxicity_anywhere_in_text_and_keeps_edge_case_rows(documents, model):
    toxic_rows = [
        (1, generate_sentence(200_000, "padding") + " “ZORPISH”"),
        (None, "blarg"),
        (9009, "blarg"),
    ]
    docs_df = documents([*toxic_rows, *make_edge_case_documents()])
    scores = to_rows(score_toxicity(docs_df, model))
    assert len(scores) == docs_df.count() and all(0 < score < 1 for _, score in scores)
    assert_rows(
        drop_toxic(docs_df, model), to_rows(documents(make_edge_case_documents()))
    )


def test_model_fit_without_labels_flags_nothing(documents, table):
    model = fit_toxicity(documents([]), table(LABEL_SCHEMA, []))
    assert drop_toxic(documents([(1, "blarg"), (2, None)]), model).count() == 2
    assert score_toxicity(documents([]), model).collect() == []


def test_model_fit_with_too_few_labels_has_no_features(documents, table):
    model = fit_toxicity(
        documents([(1, "blarg"), (2, None)]), table(LABEL_SCHEMA, [(1, 1), (2, 0)])
    )
    assert len(model.features) == 0 and np.all(
        model.scores(pa.array(["blarg", "fine"])) < 0.5
    )


def test_toxicity_query_accuracy_on_held_out_data(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
    assert (
        queries.load_training_labels(spark, data_dir)
        .join(scored_df.filter("held_out"), "doc_id")
        .isEmpty()
    )
