"""Fuzzy hash keys based on the Golay code: 64-bit fingerprints within Hamming distance 3 always share a key.

The (23, 12) Golay code is perfect: every 23-bit segment is within distance 3 of exactly one of its 4,096
codewords. Decoding a segment and its 23 single-bit neighbours yields one or six codewords. Two segments within
distance 2 share a neighbour, and therefore a codeword.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
_SEGMENT_BITS, _INDEX_BITS, _TAIL_BITS = 23, 12, 9
_CHECK_BITS = _SEGMENT_BITS - _INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_MAX_CODEWORDS = 6
_TABLE_BITS = 3
_NO_CODEWORD = -1


def _syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, _SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return segments


def _flip_masks(max_bits: int) -> np.ndarray:
    bits = [1 << bit for bit in range(_SEGMENT_BITS)]
    return np.array(
        [
            sum(subset)
            for count in range(max_bits + 1)
            for subset in combinations(bits, count)
        ]
    )


def _build_correction_table() -> np.ndarray:
    """Build a table, indexed by syndrome, of XOR masks to each codeword that a segment or its neighbours decode to."""
    error_patterns = _flip_masks(3)
    neighbour_masks = _flip_masks(1)
    decode_table = error_patterns[np.argsort(_syndromes(error_patterns))]
    corrections = (
        neighbour_masks
        ^ decode_table[
            np.arange(len(decode_table))[:, None] ^ _syndromes(neighbour_masks)
        ]
    )
    unique_corrections = [sorted(set(masks)) for masks in corrections.tolist()]
    return np.array(
        [
            masks + [_NO_CODEWORD] * (_MAX_CODEWORDS - len(masks))
            for masks in unique_corrections
        ],
        np.int32,
    )


_CORRECTIONS = _build_correction_table()


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return a row of six codeword indices for each 23-bit segment, padded with -1."""
    corrections = _CORRECTIONS[_syndromes(segments)]
    return np.where(
        corrections == _NO_CODEWORD,
        _NO_CODEWORD,
        (segments[:, None] ^ corrections) >> _CHECK_BITS,
    )


def _cross_concat_bits(high: np.ndarray, low: np.ndarray, low_bits: int) -> np.ndarray:
    """Concatenate the bits of every (``high``, ``low``) pair in each row. A result is negative if either input is."""
    return (high[:, :, None] << low_bits | low[:, None, :]).reshape(
        len(high), high.shape[1] * low.shape[1]
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of the signed 64-bit ``fingerprints`` (69 each on average) and each key's fingerprint.

    A fingerprint is split into two segments and an 18-bit tail. For any distribution of three bit errors, one of
    the tables below has at most two in each segment it decodes, and none in the bits it matches exactly. Every
    key has at least 33 bits, so buckets stay small even with billions of fingerprints.
    """

    def get_bits(start: int, count: int) -> np.ndarray:
        return (fingerprints >> start & (1 << count) - 1)[:, None]

    first_segment = get_bits(0, _SEGMENT_BITS)
    second_segment = get_bits(_SEGMENT_BITS, _SEGMENT_BITS)
    tail_low = get_bits(2 * _SEGMENT_BITS, _TAIL_BITS)
    tail_high = get_bits(2 * _SEGMENT_BITS + _TAIL_BITS, _TAIL_BITS)
    tail = _cross_concat_bits(tail_high, tail_low, _TAIL_BITS)
    first_codewords = nearby_codewords(first_segment[:, 0])
    second_codewords = nearby_codewords(second_segment[:, 0])
    codeword_pairs = _cross_concat_bits(first_codewords, second_codewords, _INDEX_BITS)
    tables = [
        # At most one error in the tail, and at most two in each segment.
        _cross_concat_bits(codeword_pairs, tail_low, _TAIL_BITS),
        _cross_concat_bits(codeword_pairs, tail_high, _TAIL_BITS),
        # Two or three errors in the tail, so at least one segment matches exactly.
        _cross_concat_bits(first_codewords, second_segment, _SEGMENT_BITS),
        _cross_concat_bits(second_codewords, first_segment, _SEGMENT_BITS),
        # All three errors in one segment.
        _cross_concat_bits(tail, first_segment, _SEGMENT_BITS),
        _cross_concat_bits(tail, second_segment, _SEGMENT_BITS),
    ]
    keys = np.hstack(
        [table << _TABLE_BITS | table_id for table_id, table in enumerate(tables)]
    )
    return keys[keys >= 0], np.repeat(fingerprints, (keys >= 0).sum(axis=1))
