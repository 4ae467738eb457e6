"""Detection and redaction of credentials in text.

Three regexes detect secrets by format. In addition, every value found in a credential context is
scored by its estimated guess cost. Easily guessed placeholders such as `your_key_here` or
`xxxxxxxx` are ignored, while values that are hard to guess are reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.guess_cost import GuessCostEstimator
from farelake.llm.text import map_texts

# Format-based rules: kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = (*SECRET_FORMATS, "weak", "strong")

# Context-based rules. Each pattern only runs if the text contains one of its keywords.
_CREDENTIAL_KEYWORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "key",
)
_NAME_PATTERN = (
    r"(?:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
_CONTEXT_PATTERNS = (
    (
        _CREDENTIAL_KEYWORDS,
        rf"""(?ai){_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    ),
    (("--",), rf"(?ai)--{_NAME_PATTERN} +(?!-){_VALUE_PATTERN}"),
    (
        ("password is",),
        rf"(?ai)password is +(?=[a-z]*[^\sa-z.,;:)?!-]){_VALUE_PATTERN}",
    ),
    (("authorization",), r"(?ai)authorization: *(?:bearer|basic) +([\w.~+/=-]+)"),
    (("://",), r"://[^\s/:@]*:([^\s/@]+)@"),
)

# Values that only reference a credential: variables, templates, calls, attributes and masks.
_REFERENCE_PATTERN = re.compile(
    r"\$\{?[A-Z_]+\}?|\$\{\w+\}|%\w+%|\{.*\}|<.*>|\[.*\]"
    r"|[A-Za-z_.]+[(\[][\w.]*[)\]]?|[a-z_]+(?:\.[A-Za-z_]+)+"
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long,"
    " bits: double, parts: array<string>>>"
)


@dataclass(frozen=True)
class SecretRules:
    """Guess-cost settings for classifying values found in a credential context.

    `weak_bits` and `strong_bits` are the inclusive lower bounds for `weak` and `strong` secrets.
    `words` is the attacker's dictionary of lowercase words, most likely first.
    """

    words: Sequence[str] = ()
    weak_bits: float = 20.0
    strong_bits: float = 50.0


class SecretSpan(NamedTuple):
    """The span of a detected secret, in code points with an exclusive end.

    The credential value runs from `value_start` to `end`. Spans scored by guess cost also have
    `bits` and `parts`.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None = None
    parts: list[str] | None = None


class SecretScanner:
    """A reusable scanner that detects and redacts secrets with a fixed set of rules."""

    def __init__(self, rules: SecretRules = SecretRules()) -> None:
        self._rules = rules
        self._guesser = GuessCostEstimator(rules.words)

    def find(self, text: str | None) -> list[SecretSpan]:
        """Return all secret spans, sorted by start offset and then in `SECRET_KINDS` order."""
        text = text or ""
        spans = list(_find_by_format(text))
        for start, end in set(_find_by_context(text)):
            bits, parts = self._guesser.cheapest(text[start:end])
            if bits >= self._rules.weak_bits:
                kind = "strong" if bits >= self._rules.strong_bits else "weak"
                spans.append(
                    SecretSpan(
                        kind, start, end, start, bits, [part.kind for part in parts]
                    )
                )
        return sorted(
            spans,
            key=lambda span: (span.start, SECRET_KINDS.index(span.kind), span.end),
        )

    def redact(self, text: str | None, mask: str) -> str | None:
        """Replace each group of overlapping secret values with a single `mask`."""
        segments, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.find(text)
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]]) if segments else text


def with_secrets(
    docs_df: DataFrame, rules: SecretRules = SecretRules(), *, text: str = "text"
) -> DataFrame:
    """Scan each text in full and add or replace `secrets`, an array of `SecretSpan` structs.

    An `assign` span runs from the name to the end of the value; other kinds cover only the value.
    `SECRET_FORMATS` matches are reported regardless of guess cost, and a value may have spans of
    several kinds. Null and empty texts have no spans. All rows and other columns are preserved,
    and no shuffle is required.
    """
    spans = map_texts(F.col(text), _SPANS_SCHEMA, lambda: SecretScanner(rules).find)
    return docs_df.withColumn("secrets", spans)


def redact_secrets(
    docs_df: DataFrame,
    rules: SecretRules = SecretRules(),
    *,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Mask the values `with_secrets` detects in the text column, preserving nulls and other data."""

    def make_redactor() -> Callable[[str | None], str | None]:
        scanner = SecretScanner(rules)
        return lambda value: scanner.redact(value, mask)

    return docs_df.withColumn(text, map_texts(F.col(text), "string", make_redactor))


def _find_by_format(text: str) -> Iterator[SecretSpan]:
    for kind, (pattern, min_length) in SECRET_FORMATS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield SecretSpan(kind, *match.span(), match.start(match.lastindex))


def _find_by_context(text: str) -> Iterator[tuple[int, int]]:
    lowercase_text = text.lower()
    for keywords, pattern in _CONTEXT_PATTERNS:
        if any(keyword in lowercase_text for keyword in keywords):
            for match in re.finditer(pattern, text):
                if not _REFERENCE_PATTERN.fullmatch(match[match.lastindex]):
                    yield match.span(match.lastindex)
