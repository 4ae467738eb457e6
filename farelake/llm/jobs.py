"""Jobs that run the text operators on the tables in a data directory, with production settings."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.language_model import score_texts
from farelake.llm.mixing import MixConfig, mix_sources
from farelake.llm.neighbours import PartitionIndex
from farelake.llm.pieces import PieceModel, load_piece_model, with_piece_ids
from farelake.llm.secret_scan import SECRET_FORMATS, SecretRules, with_secrets
from farelake.llm.simhash import find_near_duplicate_groups
from farelake.llm.text import resolve_vocabulary_path
from farelake.llm.token_counts import RankFile
from farelake.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from farelake.sources.dataset import table_path
from farelake.sources.storage import literal

TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 20

# Source weights cycle through 3, 1, 2. The budget is 1.5x the corpus, at most 2 epochs per source.
MIX_CONFIG = MixConfig(
    lambda sources: [*islice(cycle((3, 1, 2)), len(sources))], budget=1.5, max_epochs=2
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `conversations` or `embeddings` table."""
    return spark.read.parquet(literal(table_path(data_dir, name)))


def load_corpus_piece_model(vocab_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece vocabulary used to encode the corpus."""
    return load_piece_model(resolve_vocabulary_path("piece_bpe_32k.model", vocab_dir))


def load_corpus_rank_file(vocab_dir: str | None = None) -> RankFile:
    """Load the byte-level BPE vocabulary used for token counts."""
    return RankFile.load(resolve_vocabulary_path("byte_bpe_50k.tiktoken", vocab_dir))


def build_secret_rules() -> SecretRules:
    """Build scan rules from a public vocabulary, so the dictionary contains no leaked secrets."""
    return SecretRules(words=load_corpus_piece_model().leading_words())


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def fit_labelled_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on two of three folds. Non-toxic labels are only used to estimate the class prior."""
    labels = labels.filter(~is_held_out(3))
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_toxicity(docs.filter(~is_held_out(3)), labels.filter("toxic = 1"), prior)


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode back to its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = with_piece_ids(docs, load_corpus_piece_model(), verify=True)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_labelled_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return with_toxicity(docs, model, output="score").select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return with_secrets(
        read_corpus_table(spark, data_dir, "documents"), build_secret_rules()
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_FORMATS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_FORMATS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on four of five folds."""
    return score_texts(read_corpus_table(spark, data_dir, "documents"), ~is_held_out(5))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of every 20th embedding, with the index's measured recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = PartitionIndex(embeddings)
    probe_plan = index.calibrate(NUM_NEIGHBOURS)
    neighbours = index.search(
        embeddings.filter("vec_id % 20 = 0"), NUM_NEIGHBOURS, probe_plan.probes
    )
    return neighbours.withColumns(
        {"probes": F.lit(probe_plan.probes), "recall": F.lit(probe_plan.recall)}
    )
