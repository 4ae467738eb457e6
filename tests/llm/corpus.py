"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text import WORD_PATTERN, create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu zé".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "r")
]

# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = """
    id member fingerprint component_id root size document source_no block segment role score
    toxicity secrets piece_ids n_tokens tokenizer hash confirmed vector partition rank _salt a.b
""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, source and "xx", source, None if text is None else len(text)


# Nulls in every column, empty and very long texts, a duplicate row, and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    document(900, None),
    document(901, "", None),
    document(902, " \t\r\n\x0b\x0c"),
    document(903, "One"),
    document(904, "ÉTÉ İ 😀 \x00\x1f 漢字", "Ünïcode"),
    document(905, generate_text(905, 70_000), "books"),
    document(906, generate_text(906)),
    document(906, generate_text(906)),
    document(907, generate_text(907), None),
    document(907, generate_text(908)),
    document(None, generate_text(909)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("x").alias(c) for c in CLASHING_COLUMNS if c not in df.columns)
    )


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
