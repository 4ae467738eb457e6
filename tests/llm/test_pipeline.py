"""Tests for the corpus pipeline, using documents designed to exercise each stage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm.jobs import load_corpus_piece_model
from farelake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    generate_text,
    with_clashing_columns,
)

# The insult and the credential are synthetic test data.
TOXIC_TEXTS = {i: f"{generate_text(i)} snarfwit" for i in range(0, 200, 5)}
TEXT_WITH_SECRET = 'api_key = "Zq81hTr0pLx55vWm" ' + generate_text(-300)
ROWS = [
    *(
        document(i, TOXIC_TEXTS.get(i, generate_text(i)), ("web", "forum")[i % 2])
        for i in range(200)
    ),
    document(300, TEXT_WITH_SECRET),
    document(301, generate_text(301, 3000)),
    document(302, generate_text(301, 3000)),
    document(303, generate_text(301, 3001)),
    *EDGE_CASE_DOCUMENTS,
]


def write_data_folder(spark, folder, rows) -> str:
    docs = documents(spark, rows)
    docs.write.parquet(str(folder / "documents.parquet"))
    label = F.col("doc_id").isin(*TOXIC_TEXTS).cast("int").alias("toxic")
    docs.filter("doc_id < 100").select("doc_id", label).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    folder = write_data_folder(spark, tmp_path, ROWS)
    docs = with_clashing_columns(documents(spark, ROWS))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed, encoded = results

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(ROWS) - count_ids(non_toxic) == Counter(TOXIC_TEXTS.keys())
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter(
        [302, 303, 901, 902, 906]
    )
    (changed,) = set(redacted) - set(deduplicated)
    assert changed.text == TEXT_WITH_SECRET.replace("Zq81hTr0pLx55vWm", "[REDACTED]")
    assert changed.n_chars == len(changed.text) and count_ids(redacted) == count_ids(
        deduplicated
    )
    assert set(mixed) <= set(redacted) and (
        count_ids(mixed)[300],
        count_ids(mixed)[905],
    ) == (2, 1)
    decode = load_corpus_piece_model().decode
    assert Counter(decode(row.piece_ids) for row in encoded) == Counter(
        row.text for row in mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
