"""Tests for the positive-unlabelled (PU) toxicity classifier, including held-out evaluation."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farelake.llm.jobs import (
    is_held_out,
    fit_labelled_toxicity_model,
    read_corpus_table,
    toxicity_scores,
)
from farelake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    minimise_risk,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    generate_text,
    with_clashing_columns,
)

# Every fifth document contains one of these synthetic insults.
INSULTS = ("Blorg!", "snarfwit", "GRUMPLE")
ROWS = [
    document(i, generate_text(i) + (f" {INSULTS[i % 3]}" if i % 5 == 0 else ""))
    for i in range(600)
]


def test_detects_unlabelled_toxic_text_among_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, ROWS + EDGE_CASE_DOCUMENTS))
    positives_df = docs.filter("doc_id % 20 = 0 AND doc_id < 600 OR doc_id IS NULL")
    model = fit_toxicity(
        docs, positives_df.union(positives_df), 0.2, TrainingConfig(max_unlabelled=500)
    )
    scored = with_toxicity(docs, model).select("doc_id", "toxicity").collect()
    assert len(scored) == len(ROWS + EDGE_CASE_DOCUMENTS)
    assert {doc_id for doc_id, score in scored if score >= 0.7} == set(range(0, 600, 5))
    assert drop_toxic(docs, model, 0.7).count() == len(scored) - 120
    assert 0 < model.score(None) == model.score("") == min(score for _, score in scored)
    assert model.score(generate_text(1, 50_000) + " snarfwit") >= 0.7


def test_scoring_ignores_features_beyond_per_text_training_limit():
    model = ToxicityModel(-3.0, {"taxi": 0, "the": 1}, [0.0, 9.0], cues_per_text=1)
    assert model.score("the taxi") == model.score("") < model.score("the")


def test_score_is_zero_without_training_examples(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    empty_df = documents(spark, [])
    for model in (fit_toxicity(docs, empty_df, 0.1), fit_toxicity(empty_df, docs, 0.1)):
        assert model.score("snarfwit") == 0
    assert with_toxicity(empty_df, model).collect() == []


def test_negative_class_risk_stays_non_negative():
    # Each positive example has a unique feature, which the model could use to overfit.
    features = pa.array(
        [[i] if i < 20 else [] for i in range(220)], pa.list_(pa.int32())
    )
    is_positive = np.arange(220) < 20
    unregularised_config = TrainingConfig(penalty=0, dropout=0)
    bias, weights = minimise_risk(
        features, is_positive, ~is_positive, 0.3, unregularised_config
    )
    risk = (
        np.logaddexp(0, bias) - 0.3 * np.logaddexp(0, bias + np.array(weights)).mean()
    )
    assert risk > -0.01


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, ROWS)
    label = (F.col("doc_id") % 5 == 0).cast("int")
    flipped_label = F.when(is_held_out(3), 1 - label).otherwise(label)
    models = [
        fit_labelled_toxicity_model(docs, docs.withColumn("toxic", t))
        for t in (label, flipped_label)
    ]
    assert models[0] == models[1]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir).join(labels_df, "doc_id", "left").collect()
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [row for row in rows if row.held_out]
    clean_scores, toxic_scores = (
        np.array([row.score for row in held_out if row.toxic == t]) for t in (0, 1)
    )
    roc_auc = (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2
    assert roc_auc > 0.85
    assert (toxic_scores >= 0.7).mean() > 0.6 and (clean_scores >= 0.7).mean() < 0.04
