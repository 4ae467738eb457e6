"""Estimate password strength from the minimum-cost segmentation into guessable patterns.

Costs are in bits (log2 of the number of guesses), so the costs of segments are additive.
The approach follows Wheeler, "Low-Budget Password Strength Estimation" (2016).
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

# Common passwords and placeholder words, roughly ordered by popularity.
COMMON_WORDS = """
    password secret token key api admin test example changeme your here my user root default none
    null true false sample dummy placeholder redacted hidden insert enter replace value string todo
    pass login welcome letmein iloveyou monkey dragon master hello sunshine princess football
    baseball shadow superman summer winter spring autumn love freedom whatever computer guest
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key further to the right.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Maps leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@310$57", "aaeiosst")

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_CHARACTER_CLASSES = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
_ANY_YEAR = "(?:19|20)?[0-9]{2}"
_YEARS, _DATES = 200, 200 * 366
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), guesses)
    for pattern, guesses in (
        (_YEAR, _YEARS),
        (rf"{_ANY_YEAR}([-/._]?){_MONTH}\2{_DAY}", _DATES),
        (rf"{_DAY}([-/._]?){_MONTH}\2{_ANY_YEAR}", _DATES),
        (rf"{_MONTH}([-/._]?){_DAY}\2{_ANY_YEAR}", _DATES),
    )
]

# Extra cost per match, since the attacker also has to guess the pattern type.
MATCH_PENALTY_BITS = 1.0

_SHORTEST_WORD = 2
_SHORTEST_RUN = 3
_LONGEST_PERIOD = 16


class PatternMatch(NamedTuple):
    """A span `[start, end)` that matches one pattern type and costs `bits` to guess."""

    start: int
    end: int
    kind: str
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary of `COMMON_WORDS` followed by `words`."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        vocab = dict.fromkeys(
            w for w in chain(COMMON_WORDS, words) if len(w) >= _SHORTEST_WORD
        )
        self._ranks = {word: rank for rank, word in enumerate(vocab, 1)}
        self._longest = max(map(len, vocab))

    def cheapest(self, value: str) -> tuple[float, list[PatternMatch]]:
        """Return the minimum cost of `value` and its match sequence, in linear time."""
        matches_by_end = defaultdict(list)
        for match in self.patterns(value):
            matches_by_end[match.end].append(match)
        bits_per_char = brute_force_bits_per_char(value)
        cost, backpointers = [0.0], [None]
        best_start = (
            0  # the optimal start of a brute-force span does not depend on its end
        )
        for end in range(1, len(value) + 1):
            brute_force = PatternMatch(
                best_start, end, "brute_force", (end - best_start) * bits_per_char
            )
            match = min(
                [*matches_by_end.pop(end, ()), brute_force],
                key=lambda m: cost[m.start] + m.bits,
            )
            cost.append(cost[match.start] + match.bits + MATCH_PENALTY_BITS)
            backpointers.append(match)
            if cost[end] < cost[best_start] + brute_force.bits:
                best_start = end
        matches, end = [], len(value)
        while end:
            matches.append(backpointers[end])
            end = backpointers[end].start
        return cost[-1], matches[::-1]

    def patterns(self, value: str) -> Iterator[PatternMatch]:
        """Find all word, date, repeat and keyboard walk matches in `value`. Matches may overlap."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[PatternMatch]:
        """Match dictionary words, adding bits for capitals, leetspeak and a trailing separator."""
        lower = "".join(char.lower()[0] for char in value)
        normalised = lower.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            for end in range(
                start + _SHORTEST_WORD, min(start + self._longest, len(value)) + 1
            ):
                if rank := self._ranks.get(normalised[start:end]):
                    n_substitutions = sum(
                        a != b for a, b in zip(lower[start:end], normalised[start:end])
                    )
                    bits = (
                        math.log2(rank) + n_substitutions + _case_bits(value[start:end])
                    )
                    yield PatternMatch(start, end, "word", bits)
                    if value[end : end + 1] in ("_", "-", "."):
                        yield PatternMatch(start, end + 1, "word", bits + 1)

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        """Match maximal runs of a repeated substring, scored by its cost and the repeat count."""
        for period in range(1, min(_LONGEST_PERIOD, len(value) // 2) + 1):
            for start, end in _find_true_runs(
                a == b for a, b in zip(value, value[period:])
            ):
                unit = value[start : start + period]
                n_repeats = (end - start) // period + 1
                is_minimal_period = (unit + unit).find(unit, 1) == period
                if (
                    n_repeats > 1
                    and n_repeats * period >= _SHORTEST_RUN
                    and is_minimal_period
                ):
                    bits = (
                        self.cheapest(unit)[0]
                        - MATCH_PENALTY_BITS
                        + math.log2(n_repeats)
                    )
                    yield PatternMatch(
                        start, start + n_repeats * period, "repeat", bits
                    )


def brute_force_bits_per_char(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in `value`."""
    return math.log2(
        sum(size for pattern, size in _CHARACTER_CLASSES if re.search(pattern, value))
        or 1
    )


def _case_bits(word: str) -> int:
    if word == word.lower():
        return 0
    return 1 if word in (word.upper(), word.capitalize()) else len(word)


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield PatternMatch(*match.span(1), "date", math.log2(guesses))


def _match_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Match maximal runs of adjacent keys, scored by start key, length, turns and shift presses."""
    positions = [_KEY_POSITIONS.get(char) for char in value]
    offsets = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in pairwise(positions)]
    shifted_keys = "".join(SHIFTED_KEYBOARD)
    for start, last in _find_true_runs(
        offset in _ADJACENT_KEY_OFFSETS for offset in offsets
    ):
        if (length := last + 1 - start) >= _SHORTEST_RUN:
            n_segments = sum(1 for _ in groupby(offsets[start:last]))
            n_shifts = sum(
                is_shifted
                for is_shifted, _ in groupby(
                    c in shifted_keys for c in value[start : last + 1]
                )
            )
            bits = (
                math.log2(len(shifted_keys) * length)
                + n_segments * math.log2(len(_ADJACENT_KEY_OFFSETS))
                + n_shifts
            )
            yield PatternMatch(start, last + 1, "keyboard_walk", bits)


def _find_true_runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    start = 0
    for flag, run in groupby(flags):
        end = start + sum(1 for _ in run)
        if flag:
            yield start, end
        start = end
