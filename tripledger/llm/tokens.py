"""Tokenize documents into chunks of token ids that fit a training sequence."""

import json
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripledger.llm.buffers import iter_chunks, flat_bytes, expand_counts

ID_BYTES = 4
_CHUNK_BYTES = 4 * 2**20
_MAX_CACHE_BYTES = 24 * 2**20
_CACHE = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_WORDS_PER_CALL = 128
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word and returns the same ids as encoding whole texts.

    A byte-level tokenizer splits at every space not followed by whitespace or an added token, so texts can be
    split and words concatenated there without changing any id. Other tokenizers encode whole texts, uncached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self._word_leads = np.arange(256) > ord(" ")
        self._word_leads[list(_WIDE_SPACE_LEADS)] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._word_leads[token.content.encode()[0]] = False
        self._cache = _CACHE.empty_table()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        if not self._cuts_words:
            return self._ask(data, offsets)
        is_boundary = self._free_cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = flat_bytes(
            self._ids_of(_array_from_offsets(data, boundaries, pa.large_binary()))
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    def _free_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        can_split = np.zeros(len(data) + 1, bool)
        can_split[:-2] = (data[:-1] == ord(" ")) & self._word_leads[data[1:]]
        can_split[offsets[1:] - 1] = False
        return can_split

    def _ask(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, id_offsets = array("I"), [0]
        for text in _array_from_offsets(data, offsets, pa.large_string()).to_pylist():
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            id_offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(id_offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding any cache misses.

        The cache stops growing once it is full. Frequent words appear early, so the miss rate stays low.
        """
        dict_array = words.dictionary_encode()
        cached = self._cache.filter(
            pc.is_in(self._cache["word"], dict_array.dictionary)
        )
        new_words = dict_array.dictionary.filter(
            pc.invert(pc.is_in(dict_array.dictionary, cached["word"]))
        )
        new_entries = pa.table([new_words, self._ask_joined(new_words)], schema=_CACHE)
        if self._cache.nbytes < _MAX_CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        lookup = pa.concat_tables([cached, new_entries])
        row_indices = pc.index_in(dict_array.dictionary, lookup["word"])
        return lookup["ids"].combine_chunks().take(row_indices.take(dict_array.indices))

    def _ask_joined(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids per word using each token's byte length."""
        data, offsets = flat_bytes(words)
        is_batch_start = ~self._free_cuts(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._ask(data, offsets[is_batch_start])
        id_offsets = np.searchsorted(
            np.append(0, np.cumsum(self._token_bytes[ids])), offsets
        )
        return _array_from_offsets(ids, id_offsets * ID_BYTES, pa.large_binary())


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, chunk_indices = expand_counts(-(-doc_lengths // max_length))
    chunk_ends = ((doc_lengths - 1) % max_length + 1)[
        doc_indices
    ] + chunk_indices * max_length
    chunk_lengths = np.minimum(chunk_ends, max_length)
    byte_offsets = np.append(0, np.cumsum(chunk_lengths)) * ID_BYTES
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "ids": _array_from_offsets(ids, byte_offsets, pa.large_binary()).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``max_length``.
    ``tokenizer_path`` is a ``tokenizers`` file on the driver.

    A null or empty text yields only ``eos_id``, and long texts are never truncated. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored. Empty input yields no chunks.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            for rows, data, offsets in iter_chunks(
                *flat_bytes(batch["text"]), _CHUNK_BYTES
            ):
                ids, id_offsets = encoder.encode(data, offsets)
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    np.insert(ids, id_offsets[1:], eos_id),
                    np.diff(id_offsets) + 1,
                    max_length,
                )
        # The Python worker is reused for other tasks and would otherwise retain this memory.
        del encoder
        pa.default_memory_pool().release_unused()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(tokenize, schema)
