"""Format multimodal conversations (text, images, audio and documents) for training.

A visitor processes each turn's typed parts in order. Text is escaped so that message content
cannot inject special tokens. Every other part is replaced by a placeholder and recorded with its
URI and the number of tokens that the placeholder expands to in the model.

    <|turn|>user<|body|>What is in <|image|>?<|end|>
    <|turn|>assistant<|body|>A cab.<|end|>
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from farelake.llm.text import iter_arrow_slices
from farelake.llm.token_counts import RankFile

# Schema of a turn's content. Input tables may omit fields that their parts do not use.
CONTENT_PARTS_SCHEMA = (
    "array<struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>>"
)

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>\n"

# Escaping doubles every backslash and inserts one after the first character of each special
# token, including tokens reserved by other common chat templates.
_ESCAPE_PATTERN = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, BODY, END))), re.DOTALL)

_LAST_BLOCK = 2**63 - 1
_SEGMENT_SCHEMA = """
    block long, segment long, formatted string, n_turns long, n_tokens long,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<kind: string, uri: string, start: long, n_tokens: long>>
"""


@dataclass(frozen=True)
class ChatFormat:
    """Settings for loss masking, attachment token counts and conversation splitting."""

    loss_roles: tuple[str, ...] = ("assistant",)
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    block_turns: int = 1024
    segment_chars: int = 1_000_000


def escape(text: str) -> str:
    """Escape all special tokens in `text`. `unescape` restores the original exactly."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore text that was escaped by `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into `(role, content)` pairs, preserving placeholders."""
    return [
        (unescape(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(formatted)
    ]


def make_text_parts(text: Column) -> Column:
    """Build the content parts array for a plain-text turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), F.make_valid_utf8(text).alias("text"))
    )


class ConversationFormatter:
    """Visitor that renders turns as text and tracks loss spans and attachments."""

    def __init__(
        self, chat_format: ChatFormat, count_tokens: Callable[[str], int]
    ) -> None:
        self._chat = chat_format
        self._count_tokens = count_tokens
        self._written: list[str] = []
        self._open_text: list[str] = []
        self._learning = False
        self.n_chars = self.n_turns = self.n_tokens = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def visit_turn(self, role: str | None, parts: Iterable[dict | None] | None) -> None:
        """Append a turn, dispatching each part to the visitor method for its type."""
        self._learning = role in self._chat.loss_roles
        self._write(TURN, 1)
        self._write_text(role or "")
        self._write(BODY, 1)
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
        }
        for part in filter(None, parts or ()):
            visitors.get(part.get("type") or "text", self.visit_document)(part)
        self._close_text()
        self._write(END, 1)
        self.n_turns += 1

    def visit_text(self, part: dict) -> None:
        """Buffer adjacent text parts to escape them together, as a special token may span parts."""
        self._open_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        """Append an image placeholder with a token count based on the number of tiles."""
        tile_counts = (
            _ceil_units(part.get(dim), 1 / self._chat.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(tile_counts) * self._chat.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        """Append an audio placeholder with a token count based on duration."""
        self._attach(
            "audio",
            part,
            _ceil_units(part.get("seconds"), self._chat.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        """Append a document placeholder, counting tokens from its text or else its page count."""
        page_tokens = _ceil_units(part.get("pages"), 1) * self._chat.tokens_per_page
        self._attach(
            "document", part, self._count_tokens(part.get("text")) or page_tokens
        )

    def result(self) -> tuple:
        """Return the formatted text, turn count, token count, loss spans and attachments."""
        formatted = "".join(self._written)
        return formatted, self.n_turns, self.n_tokens, self.loss_spans, self.attachments

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._close_text()
        self.attachments.append((kind, part.get("uri"), self.n_chars, n_tokens))
        self._write(f"<|{kind}|>", n_tokens)

    def _close_text(self) -> None:
        start = self.n_chars
        self._write_text("".join(self._open_text))
        self._open_text.clear()
        if self._learning and self.n_chars > start:
            self.loss_spans.append((start, self.n_chars))

    def _write_text(self, text: str) -> None:
        if escaped := escape(text):
            self._write(escaped, self._count_tokens(escaped))

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self.n_chars += len(text)
        self.n_tokens += n_tokens


def format_conversations(
    turns: DataFrame, vocabulary: RankFile, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts`; other columns are ignored.

    The output has `formatted`, `n_turns`, `n_tokens` (after placeholder expansion), `attachments`
    and `loss_spans`, which cover the text of `loss_roles`. Offsets are in code points of
    `formatted`.

    Each conversation produces one row unless it is very long. Long conversations are partitioned
    by `block`, a range of `block_turns` turn numbers. Within a block, a new `segment` starts at
    the first turn after `segment_chars` characters. Concatenating the rows in `(block, segment)`
    order reconstructs the conversation.

    Turns are sorted by number (nulls last), then by role and content; duplicates are kept. A null
    role, content or text is treated as empty, and null IDs are grouped as one conversation. Parts
    with no type are treated as text, and unknown types as documents. A missing size defaults to
    one tile, token or page.
    """
    block = F.coalesce(
        F.floor(F.col("turn") / chat_format.block_turns), F.lit(_LAST_BLOCK)
    )
    turns_with_block = turns.select(
        "conv_id", block.alias("block"), "turn", "role", "parts"
    )
    id_field = StructField("conv_id", turns_with_block.schema["conv_id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_SEGMENT_SCHEMA)])
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        count_tokens = vocabulary.counter()
        sorted_rows = (
            row
            for batch in batches
            for chunk in iter_arrow_slices(batch)
            for row in chunk.to_pylist()
        )
        for key, block_rows in groupby(sorted_rows, itemgetter("conv_id", "block")):
            segment_index = 0
            formatter = ConversationFormatter(chat_format, count_tokens)
            for row in block_rows:
                if formatter.n_chars >= chat_format.segment_chars:
                    yield formatter.n_chars, (*key, segment_index, *formatter.result())
                    segment_index = segment_index + 1
                    formatter = ConversationFormatter(chat_format, count_tokens)
                formatter.visit_turn(row["role"], row["parts"])
            yield formatter.n_chars, (*key, segment_index, *formatter.result())

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for n_chars, segment in iter_segments(batches):
            buffer.append(segment)
            if (
                buffered_chars := buffered_chars + n_chars
            ) >= chat_format.segment_chars:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    sort_keys = ("conv_id", "block", F.asc_nulls_last("turn"), "role", "parts")
    partitioned_turns = turns_with_block.repartition(
        "conv_id", "block"
    ).sortWithinPartitions(*sort_keys)
    return partitioned_turns.mapInArrow(format_partition, schema)


def _ceil_units(amount: float | None, scale: float) -> int:
    """Scale `amount` and round up to whole units, returning 1 if it is missing or out of range."""
    is_valid = amount is not None and 0 < amount < 2**31
    return max(math.ceil(round(amount * scale, 9)), 1) if is_valid else 1
