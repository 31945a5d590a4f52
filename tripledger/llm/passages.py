"""Split texts into passages and encode each as a fixed-size, language-agnostic feature vector."""

import string

import numpy as np
import pyarrow as pa

from tripledger.llm.buffers import iter_chunks, flat_bytes, expand_counts

PASSAGE_BYTES = 512
_CHUNK_BYTES = 2**19

_BYTE_CLASSES = (
    b" \t\r\v\f",
    b"\n",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
    bytes(range(128, 256)),
    bytes(range(128)),
)
_CLASSES = len(_BYTE_CLASSES)
_LAST_BLANK_CLASS = 1
_BYTE_TO_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES].index(True) for byte in range(256)],
    np.uint8,
)
# A word's hash is the sum of its per-byte hashes.
_BYTE_TO_HASH = np.random.default_rng(0).integers(
    2**32, size=256, dtype=np.uint32
) * (_BYTE_TO_CLASS > _LAST_BLANK_CLASS)
_WORD_LENGTHS, _WORD_BUCKETS = 16, 64
NUM_FEATURES = _CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 3


def _sqrt_frequencies(
    passage_ids: np.ndarray, bins: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    """Return the square root of each passage's normalized histogram. Each row is a unit vector or all zeros."""
    counts = np.bincount(
        passage_ids * num_bins + bins, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def _duplicate_ratio(
    passage_ids: np.ndarray, hashes: np.ndarray, num_passages: int
) -> np.ndarray:
    keys = np.sort(passage_ids << 32 | hashes)
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
    )
    return duplicate_counts / np.maximum(
        1, np.bincount(passage_ids, minlength=num_passages)
    )


def _extract_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    num_passages = len(sizes)
    passage_ids = np.repeat(np.arange(len(sizes)), sizes)
    classes = _BYTE_TO_CLASS.take(data)
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1][sizes > 0]] = 0
    in_word = classes > _LAST_BLANK_CLASS
    word_starts = np.flatnonzero(in_word & (prev_classes <= _LAST_BLANK_CLASS))
    word_passage_ids = passage_ids[word_starts]
    word_lengths = np.add.reduceat(in_word, word_starts, dtype=np.int32)
    word_hashes = np.add.reduceat(
        _BYTE_TO_HASH.take(data), word_starts, dtype=np.uint32
    )
    bigram_hashes = word_hashes * np.uint32(31) + np.roll(word_hashes, 1) * (
        np.diff(word_passage_ids, prepend=-1) == 0
    )
    return np.column_stack(
        [
            _sqrt_frequencies(
                passage_ids,
                prev_classes * _CLASSES + classes,
                num_passages,
                _CLASSES**2,
            ),
            _sqrt_frequencies(
                word_passage_ids,
                np.minimum(word_lengths, _WORD_LENGTHS) - 1,
                num_passages,
                _WORD_LENGTHS,
            ),
            _sqrt_frequencies(
                word_passage_ids,
                word_hashes % _WORD_BUCKETS,
                num_passages,
                _WORD_BUCKETS,
            ),
            _duplicate_ratio(word_passage_ids, word_hashes, num_passages),
            _duplicate_ratio(word_passage_ids, bigram_hashes, num_passages),
            np.sqrt(sizes / PASSAGE_BYTES),
        ]
    ).astype(np.float16)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature vector for each passage and the number of passages per text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; a null or empty text yields one empty
    passage. Features cover character-class bigrams, word lengths, hashed words, duplicate ratios and passage size.
    """
    data, offsets = flat_bytes(texts)
    sizes = np.diff(offsets)
    passage_counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_idx, passage_idx = expand_counts(passage_counts)
    bounds = np.append(
        offsets[text_idx] + sizes[text_idx] * passage_idx // passage_counts[text_idx],
        offsets[-1],
    )
    features = np.empty((len(text_idx), NUM_FEATURES), np.float16)
    for rows, chunk, chunk_offsets in iter_chunks(data, bounds, _CHUNK_BYTES):
        features[rows] = _extract_features(chunk, chunk_offsets)
    return features, passage_counts
