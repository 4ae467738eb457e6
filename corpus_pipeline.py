"""Prepare raw documents for training: filter, deduplicate, redact, mix and tokenize.

Every stage takes a session, the output of the previous stage, and the data directory. All but the
last preserve the input columns. Empty input produces empty output, and nulls and duplicates are
handled as documented by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.jobs import (
    MIX_CONFIG,
    TOXICITY_THRESHOLD,
    fit_labelled_toxicity_model,
    load_corpus_piece_model,
    read_corpus_table,
    build_secret_rules,
)
from farelake.llm.mixing import mix_sources
from farelake.llm.pieces import with_piece_ids
from farelake.llm.secret_scan import redact_secrets
from farelake.llm.simhash import drop_near_duplicates
from farelake.llm.toxicity import drop_toxic
from farelake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted to confirmed labels. Null texts are kept."""
    model = fit_labelled_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` (null for a null text). No rows are dropped."""
    return redact_secrets(docs, build_secret_rules()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to each source's target share. Texts without words are dropped."""
    return mix_sources(docs, MIX_CONFIG).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `piece_ids` and `n_pieces`, which are null for a null text."""
    return with_piece_ids(docs, load_corpus_piece_model()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
