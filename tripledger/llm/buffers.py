"""Access Arrow string arrays as flat byte buffers, so tasks can vectorize operations across many texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty strings."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, copying one at a time. Nulls are treated as empty strings."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_chunks(
    data: np.ndarray, offsets: np.ndarray, max_bytes: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, bytes and offsets of each chunk of up to ``max_bytes``.

    Texts are never split; a text that exceeds the limit gets its own chunk.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end), data[offsets[start] : offsets[end]], offsets[
            start : end + 1
        ] - offsets[start]
        start = end


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes ``counts``, return each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
