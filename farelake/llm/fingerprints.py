"""Threshold-scaled sketches (FracMinHash), implemented with built-in Spark functions only.

A sketch retains every shingle hash in the lowest `1 / scale` of the hash range. Unlike a
fixed-size sketch it grows with the text, and each shingle is sampled independently of the others.
The sketch of a union is therefore the union of the sketches, and the fraction of a short text's
hashes found in a long text's sketch estimates containment, regardless of the size difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.reuse import bind_once
from farelake.llm.text import words
from farelake.operators.salting import salted_join
from farelake.sources.scratch import materialize

_HASH_RANGE = 2**63


def fingerprint(text: Column, shingle_words: int = 5, scale: int = 8) -> Column:
    """Return a struct of a text's sorted, sampled shingle `hashes` and a `digest` of all its words.

    Case and whitespace are ignored. A text shorter than a shingle counts as one shingle, and null
    text is treated as empty. A short text may retain no hashes; the digest still detects equality.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def build_sketch(word_hashes: Column) -> Column:
        # Fetch words by index, because `slice` copies the whole array each time.
        def hash_shingle(first: Column, index: Column) -> Column:
            rest = (
                F.get(word_hashes, index + offset) for offset in range(1, shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(first, *rest), 1)

        n_shingles = F.greatest(
            F.size(word_hashes) - shingle_words + 1,
            F.least(F.size(word_hashes), F.lit(1)),
        )
        shingle_hashes = F.transform(F.slice(word_hashes, 1, n_shingles), hash_shingle)
        sampled = F.sort_array(
            F.array_distinct(_filter_hashes_by_scale(shingle_hashes, scale))
        )
        return F.struct(
            F.xxhash64(word_hashes).alias("digest"), sampled.alias("hashes")
        )

    return bind_once(
        F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)), build_sketch
    )


def with_fingerprint(
    docs: DataFrame,
    *,
    text: str = "text",
    output: str = "fingerprint",
    shingle_words: int = 5,
    scale: int = 8,
) -> DataFrame:
    """Add or replace a column with each full text's `fingerprint`. Keeps all rows; no shuffle."""
    return docs.withColumn(output, fingerprint(F.col(text), shingle_words, scale))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns 1 for equal texts, and otherwise 0 if `query` has no hashes.
    """
    return _estimate_overlap_ratio(query, reference, F.size(query["hashes"]))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Returns 1 for equal texts, else 0 if neither has any hashes."""
    return _estimate_overlap_ratio(
        left, right, F.size(F.array_union(left["hashes"], right["hashes"]))
    )


def merged(left: Column, right: Column) -> Column:
    """Return the union of two fingerprints. The digest is null unless the texts are equal."""
    digest = F.when(left["digest"] == right["digest"], left["digest"])
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return F.struct(digest.alias("digest"), hashes.alias("hashes"))


def downsample_fingerprint(sketch: Column, scale: int) -> Column:
    """Downsample a fingerprint to a larger `scale` for comparison with others at that scale."""
    return sketch.withField("hashes", _filter_hashes_by_scale(sketch["hashes"], scale))


def as_text(sketch: Column) -> Column:
    """Serialise a fingerprint as `<digest>:<hashes>`, using 16 hex digits per value."""

    def to_hex(value: Column) -> Column:
        return F.lpad(F.hex(value), 16, "0")

    hashes = F.array_join(F.transform(sketch["hashes"], to_hex), "")
    return F.lower(F.concat_ws(":", to_hex(sketch["digest"]), hashes))


def estimate_corpus_containment(
    docs: DataFrame,
    corpus: DataFrame,
    *,
    key: str = "doc_id",
    sketch: str = "fingerprint",
) -> DataFrame:
    """Return `n_hashes` and `containment` in the merged `corpus` sketch for each id in `docs`.

    The merged sketch is a table of hashes, so it has no size limit. Rows sharing an id, including
    null, are also merged. Containment is 0 for a document with no hashes.
    """
    hashes = F.explode_outer(F.col(sketch)["hashes"]).alias("hash")
    corpus_hashes = corpus.select(hashes).distinct().withColumn("known", F.lit(True))
    doc_hashes = materialize(
        docs.select(F.col(key).alias("id"), hashes).distinct(), "sketch-hashes"
    )
    joined = salted_join(doc_hashes, corpus_hashes, ["hash"], ["id"], "left")
    return joined.groupBy(F.col("id").alias(key)).agg(
        F.count("hash").alias("n_hashes"),
        F.zeroifnull(F.try_divide(F.count("known"), F.count("hash"))).alias(
            "containment"
        ),
    )


def _filter_hashes_by_scale(hashes: Column, scale: int) -> Column:
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return F.filter(hashes, lambda value: value <= _HASH_RANGE // scale - 1)


def _estimate_overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    estimate = F.zeroifnull(F.try_divide(intersection_size, denominator))
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(estimate)
