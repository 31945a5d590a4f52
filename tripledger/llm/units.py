"""Split text into deduplication units and hash them, ignoring case, punctuation and whitespace."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_digest, xxh3_128_digest

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"
_WORD_DIGEST_BYTES = 8
_LINE, _STRETCH, _TEXT = range(3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class UnitConfig:
    """Deduplication unit settings. A unit is any non-blank text between two ``separator`` matches, however short.

    Short lines can repeat by chance, so a duplicate line is weighted by its word count times its occurrences in
    the corpus. Consecutive duplicate lines are removed if their total weight reaches ``min_words``.

    A passage pasted into the middle of a line shares no line with its original. To detect those too, whole texts
    and shingles of ``stretch_words`` words are also units, and their duplicates are always removed. Shingles are
    selected by content (winnowing), so all copies of a passage of ``passage_words`` words share at least one.
    Set ``passage_words`` to None to match only whole lines or paragraphs.
    """

    separator: str = LINE_SEPARATOR
    min_words: int = 20
    stretch_words: int = 32
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            min(self.min_words, self.stretch_words) < 1
            or (self.passage_words or sys.maxsize) < self.stretch_words
        ):
            raise ValueError("A unit needs a word, and a passage must hold a stretch")

    @property
    def margin_words(self) -> int:
        """The maximum number of words a duplicate passage can extend beyond its first or last shared shingle."""
        return (self.passage_words or self.stretch_words) - self.stretch_words


def _normalize_character(character: str) -> int:
    """Return the normalized, case-folded code point of a word character, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    normalized = unicodedata.normalize("NFKC", character).casefold()
    return ord(normalized if len(normalized) == 1 else character.lower()[0])


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 29) * _HASH_MULTIPLIER


def _min_hash_shingle_starts(word_hashes: np.ndarray, units: UnitConfig) -> np.ndarray:
    """Return the distinct start indices of the minimum-hash shingles of all passage-sized windows."""
    if not units.passage_words or len(word_hashes) < units.passage_words:
        return np.empty(0, np.int64)
    prefix_sums = np.cumsum(np.append(np.uint64(0), _mix_hashes(word_hashes)))
    hashes = _mix_hashes(
        prefix_sums[units.stretch_words :] - prefix_sums[: -units.stretch_words]
    )
    windows = sliding_window_view(hashes, units.passage_words - units.stretch_words + 1)
    min_offsets = np.concatenate(
        [windows[i : i + 2**16].argmin(axis=1) for i in range(0, len(windows), 2**16)]
    )
    starts = min_offsets + np.arange(len(windows))
    return starts[np.diff(starts, prepend=-1) > 0]


def _count_matching_words(margin: bytes, other: bytes) -> int:
    return sum(takewhile(bool, map(eq, margin, other))) // _WORD_DIGEST_BYTES


class WordIndex(NamedTuple):
    """A text's normalized code points and each word's start and end offsets, without and with a trailing space."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spaced_ends: np.ndarray

    def margins(self, start: int, end: int, reach: int) -> tuple[bytes, bytes]:
        """Return the digests of up to ``reach`` words before and after a shingle, nearest first."""

        def hash_words(indices: range) -> bytes:
            return b"".join(
                xxh3_64_digest(self.folded[self.starts[i] : self.ends[i]])
                for i in indices[:reach]
            )

        start_word, end_word = self.starts.searchsorted((start, end)).tolist()
        return hash_words(range(start_word)[::-1]), hash_words(
            range(end_word, len(self.starts))
        )

    def widened(
        self, start: int, end: int, reach: int, margins: tuple[bytes, bytes]
    ) -> tuple[int, int]:
        """Extend a shingle's span over the adjacent words that match the ``margins`` of another occurrence."""
        left, right = map(
            _count_matching_words, self.margins(start, end, reach), margins
        )
        start_word, end_word = self.starts.searchsorted((start, end)).tolist()
        return min(start, int(self.starts[start_word - left])), int(
            self.spaced_ends[end_word + right - 1]
        )


class UnitHasher:
    def __init__(self, units: UnitConfig) -> None:
        self._units = units
        self._separator = re.compile(units.separator)
        self._folds = np.full(sys.maxunicode + 1, -1, np.int32)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self._folds.take(code_points)
        if folded.min(initial=0) >= 0:
            return folded
        for code_point in np.unique(code_points[folded < 0]).tolist():
            self._folds[code_point] = _normalize_character(chr(code_point))
        return self._folds.take(code_points)

    def words(self, text: str) -> WordIndex:
        code_points = np.frombuffer(f"{text}\n".encode("utf-32-le"), "<u4")
        folded = self._fold(code_points)
        boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return WordIndex(
            folded, starts.copy(), ends, ends + (code_points[ends] == ord(" "))
        )

    def digests(self, text: str) -> Iterator[tuple[bytes, int, int, bool, int]]:
        """Yield each unit's 128-bit digest, start and exclusive end character offsets, shingle flag and weight.

        A line's weight is its word count. Other units get ``min_words``, so their duplicates are always removed.
        Units without words are hashed on their stripped raw text.
        """
        folded, starts, ends, spaced_ends = self.words(text)
        keep_mask = folded > 0
        keep_mask[ends] = True
        normalized = memoryview(folded[keep_mask])
        word_offsets = np.append(0, np.cumsum(ends - starts + 1))

        breaks = [
            0,
            *(match.end() for match in self._separator.finditer(text)),
            len(text),
        ]
        first_words = np.searchsorted(starts, breaks)
        bounds = word_offsets[first_words].tolist()
        word_counts = np.diff(first_words).tolist()
        for (start, end), (a, b), word_count in zip(
            pairwise(breaks), pairwise(bounds), word_counts, strict=True
        ):
            if content := normalized[a:b] or text[start:end].strip().encode():
                yield xxh3_128_digest(
                    content, seed=_LINE
                ), start, end, False, word_count
        if self._units.passage_words and (
            content := normalized or text.strip().encode()
        ):
            yield xxh3_128_digest(content, seed=_TEXT), 0, len(
                text
            ), False, self._units.min_words

        shingle_starts = _min_hash_shingle_starts(
            np.add.reduceat(folded, starts, dtype=np.uint64), self._units
        )
        shingle_ends = shingle_starts + self._units.stretch_words
        shingle_bounds = zip(
            word_offsets[shingle_starts].tolist(),
            word_offsets[shingle_ends].tolist(),
            strict=True,
        )
        digests = [
            xxh3_128_digest(normalized[a:b], seed=_STRETCH) for a, b in shingle_bounds
        ]
        spans = starts[shingle_starts].tolist(), spaced_ends[shingle_ends - 1].tolist()
        yield from zip(digests, *spans, repeat(True), repeat(self._units.min_words))
