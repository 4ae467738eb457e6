"""SentencePiece encoding and decoding by a Viterbi search that an Aho-Corasick automaton drives.

The automaton reads a word once. At each position its output links give every piece that ends
there, and each of them relaxes the best score of that position.

For a unigram model that is the whole method. The scores of a BPE model are merge ranks, and the
path with the best sum of ranks is not what its tokenizer returns. There a step scores zero if
merging would leave its two pieces apart, and minus infinity otherwise. Exactly one path is finite,
and it is the BPE encoding, so both kinds of model give the ids of the SentencePiece library.
"""

from __future__ import annotations

import math
import re
import string
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from farelake.llm.text import map_texts, map_values

# The character that stands for a space in pieces.
SPACE = "▁"

_LOG_ZERO = -math.inf
_MAX_CACHED_CHARACTERS = 5_000_000


@dataclass(frozen=True)
class PieceModel:
    """What encoding and decoding need from a `.model` file. It travels with the tasks."""

    pieces: list[str]
    scores: dict[str, float]  # of the pieces that text can match
    surfaces: list[bytes]  # what each id decodes to
    byte_ids: list[int]  # by byte value; empty without byte fallback
    unknown_id: int
    is_bpe: bool
    adds_leading_space: bool
    serialized: bytes

    def leading_words(self) -> list[str]:
        """The alphabetic pieces that begin a word, in lower case, most frequent first."""
        ranked = sorted(self.scores, key=self.scores.get, reverse=True)
        leading = (piece[1:].lower() for piece in ranked if piece[0] == SPACE)
        return list(dict.fromkeys(word for word in leading if word.isalpha()))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids that are all in the vocabulary."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")
        padded = self.adds_leading_space and text.startswith(" ")
        if padded and next(self.pieces[i] for i in ids if self.surfaces[i]).startswith(
            SPACE
        ):
            return text[1:]
        return text


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model. Raises `ValueError` for features it cannot reproduce."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    kinds = ModelProto.SentencePiece
    spec = proto.trainer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
        or any(
            entry.type in (kinds.USER_DEFINED, kinds.UNUSED) for entry in proto.pieces
        )
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")

    def surface(entry: ModelProto.SentencePiece) -> bytes:
        if entry.type == kinds.BYTE:
            return bytes([int(entry.piece[1:-1], 16)])
        special = {kinds.CONTROL: "", kinds.UNKNOWN: spec.unk_surface}
        return special.get(entry.type, entry.piece.replace(SPACE, " ")).encode()

    surfaces = [surface(entry) for entry in proto.pieces]
    byte_ids = [
        number for number, entry in enumerate(proto.pieces) if entry.type == kinds.BYTE
    ]
    return PieceModel(
        pieces=[entry.piece for entry in proto.pieces],
        scores={e.piece: e.score for e in proto.pieces if e.type == kinds.NORMAL},
        surfaces=surfaces,
        byte_ids=sorted(byte_ids, key=surfaces.__getitem__),
        unknown_id=spec.unk_id,
        is_bpe=spec.model_type == TrainerSpec.BPE,
        adds_leading_space=proto.normalizer_spec.add_dummy_prefix,
        serialized=serialized,
    )


class PieceEncoder:
    """The automaton of a model, with a bounded memory of the words and steps that it has met."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._alphabet = {piece for piece in model.scores if len(piece) == 1}
        self._word = _build_word_pattern(model)
        self._start_afresh()

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a text, without begin or end marks."""
        if self._room <= 0:
            self._start_afresh()
        known = self._known.get
        words = self._word.findall(self._normalize(text))
        packed = [known(word) or self._encode_word(word) for word in words]
        return np.frombuffer(b"".join(packed), np.int32)

    def _start_afresh(self) -> None:
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHED_CHARACTERS
        self._automaton = ahocorasick.Automaton()
        for number, piece in enumerate(self._model.pieces):
            if piece in self._model.scores:
                self._automaton.add_word(
                    piece,
                    (number, len(piece), _TransitionScoreCache(self._model, piece)),
                )
        self._automaton.make_automaton()

    def _encode_word(self, word: str) -> bytes:
        if self._alphabet.issuperset(word):
            ids = self._best_path(word)
        else:
            ids = []
            for covered, characters in groupby(word, self._alphabet.__contains__):
                ids += (self._best_path if covered else self._fall_back)(
                    "".join(characters)
                )
        self._room -= len(word)
        self._known[word] = packed = array("i", ids).tobytes()
        return packed

    def _best_path(self, word: str) -> list[int]:
        # By a prefix's last character; the empty prefix is at -1.
        best = [_LOG_ZERO] * len(word) + [0.0]
        last = [None] * (len(word) + 1)
        for end, (number, length, steps) in self._automaton.iter(word):
            # No score is positive, so a position that has reached zero is settled.
            if (
                best[end]
                and (score := best[end - length] + steps[last[end - length]])
                > best[end]
            ):
                best[end], last[end] = score, number
        ids = []
        end = len(word) - 1
        pieces = self._model.pieces
        while end >= 0:
            ids.append(last[end])
            end -= len(pieces[last[end]])
        return ids[::-1]

    def _fall_back(self, uncovered: str) -> list[int]:
        if not self._model.byte_ids:
            return [self._model.unknown_id]
        return [self._model.byte_ids[byte] for byte in uncovered.encode()]


def _build_word_pattern(model: PieceModel) -> re.Pattern[str]:
    """Split text where no piece can reach across: before spaces, and at both ends of letters.

    Whatever shares a piece with a letter counts as one, so the encoding is the same as unsplit.
    """
    bodies = [piece.lstrip(SPACE) for piece in model.scores]
    if any(SPACE in body for body in bodies):
        return re.compile("(?s).+")
    letters, before = set(string.ascii_letters), 0
    while len(letters) > before:
        before = len(letters)
        letters.update(*(body for body in bodies if not letters.isdisjoint(body)))
    listed = re.escape("".join(sorted(letters)))
    return re.compile(f"{SPACE}*[{listed}]+|{SPACE}*[^{SPACE}{listed}]+|{SPACE}+")


class _TransitionScoreCache(dict):
    """The score of one piece by the id of the piece before it, worked out when first asked for."""

    __slots__ = ("_model", "_piece")

    def __init__(self, model: PieceModel, piece: str) -> None:
        self._model, self._piece = model, piece

    def __missing__(self, before: int | None) -> float:
        model = self._model
        score = self._model.scores[self._piece]
        if model.is_bpe:
            pair = (
                [self._piece] if before is None else [model.pieces[before], self._piece]
            )
            score = (
                0.0
                if _apply_bpe_merges("".join(pair), model.scores) == pair
                else _LOG_ZERO
            )
        self[before] = score
        return score


def _apply_bpe_merges(characters: str, scores: dict[str, float]) -> list[str]:
    """What BPE makes of a few characters: the best-ranked merge first, of equal ones the first."""
    symbols = list(characters)
    ranks = [
        scores.get(first + second, _LOG_ZERO) for first, second in pairwise(symbols)
    ]
    while ranks and (top := max(ranks)) > _LOG_ZERO:
        at = ranks.index(top)
        symbols[at] += symbols.pop(at + 1)
        del ranks[at]
        if at > 0:
            ranks[at - 1] = scores.get(symbols[at - 1] + symbols[at], _LOG_ZERO)
        if at < len(ranks):
            ranks[at] = scores.get(symbols[at] + symbols[at + 1], _LOG_ZERO)
    return symbols


def with_piece_ids(
    docs: DataFrame, model: PieceModel, *, text: str = "text", verify: bool = False
) -> DataFrame:
    """Add `piece_ids` and `n_pieces` for each whole text, without a shuffle.

    `verify` decodes the ids again and adds `round_trip`: whether that gave the text back. It
    does unless the model's normalisation loses something; a literal U+2581 becomes a space.

    A null text gives nulls and an empty one no pieces. Every row stays, repeated ones too, and
    so does every column but those that have the name of an added one.
    """

    def prepare() -> Callable[[str | None], dict | None]:
        encoder = PieceEncoder(model)

        def encode(value: str | None) -> dict | None:
            if value is None:
                return None
            ids = encoder.encode(value)
            same = model.decode(ids.tolist()) == value if verify else None
            return {"piece_ids": ids, "n_pieces": len(ids), "round_trip": same}

        return encode

    fields = "piece_ids array<int>, n_pieces long, round_trip boolean"
    encoded = map_texts(F.col(text), fields, prepare)
    names = ["piece_ids", "n_pieces", *(["round_trip"] if verify else [])]
    return docs.withColumns({name: encoded[name] for name in names})


def with_decoded_text(
    rows: DataFrame,
    model: PieceModel,
    *,
    ids: str = "piece_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add, or replace, the column `output` with the text of each list of piece ids.

    A null list gives null. Control pieces give nothing, null ids and ids outside the vocabulary
    the model's mark for unknown text, and byte pieces that are not UTF-8 give U+FFFD.
    """
    valid = F.transform(
        ids,
        lambda i: F.when(i.between(0, len(model.pieces) - 1), i).otherwise(
            model.unknown_id
        ),
    )

    def decode(value: list[int] | None) -> str | None:
        return None if value is None else model.decode(value)

    return rows.withColumn(output, map_values(valid, "string", lambda: decode))
