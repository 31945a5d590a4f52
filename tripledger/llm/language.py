"""Hierarchical language identification: predict the language family, then the language within that family."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.llm.buffers import iter_texts
from tripledger.llm.frames import broadcast_model, skew_safe_join, lottery, materialize
from tripledger.llm.svm import OneVersusOne, SparseVector, fit_svm
from tripledger.session import create_local_dataframe

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 1000
# Caps the size of the broadcast model, which takes 128 kB per class pair.
MAX_PAIRS = 2000

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
_LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "malayo-polynesian": "id jv mg mi ms su tl",
    "bantu": "rw sn sw xh zu",
    "tai": "lo th",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

_HASH_BITS = 15
_DIMENSIONS = 2**_HASH_BITS
_CHUNK_BYTES = 2**18
_EXCERPT_BYTES = 48
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Each 4-byte window is masked to its first 1, 2, 3 or 4 bytes, then hashed with a different odd multiplier per length.
_GRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GRAM_FACTORS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_SPARSE_ENTRY_DTYPE = np.dtype([("place", "<u2"), ("value", "<f2")])
_LETTER = r"\p{L}"


def ngram_vector(text: bytes) -> SparseVector:
    """Encode lowercase text as a unit vector of hashed byte 1- to 4-grams, weighted by square-rooted counts."""
    letters = b" " + text.translate(_LETTER_TRANSLATION_TABLE) + b"   "
    windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    counts = 0
    for start in range(0, len(windows), _CHUNK_BYTES):
        hashes = (
            windows[start : start + _CHUNK_BYTES] & _GRAM_MASKS
        ) * _GRAM_FACTORS >> 32 - _HASH_BITS
        counts = counts + np.bincount(hashes.ravel(), minlength=_DIMENSIONS)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(
        counts[indices] / (len(_GRAM_MASKS) * len(windows)), dtype=np.float32
    )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, text: bytes) -> tuple[str, str, float]:
        vector = ngram_vector(text)
        family, family_confidence = self.families.vote(vector)
        language, confidence = self.languages[family].vote(vector)
        return language, family, family_confidence * confidence


def _encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each full text and a short excerpt from its middle, since short texts are the hardest to classify."""

    def encode(text: bytes) -> bytes:
        return np.rec.fromarrays(
            ngram_vector(text), dtype=_SPARSE_ENTRY_DTYPE
        ).tobytes()

    for batch in batches:
        texts = iter_texts(pc.utf8_lower(batch["text"]))
        vectors = [
            [encode(text), encode(text[len(text) // 2 :][:_EXCERPT_BYTES])]
            for text in texts
        ]
        yield batch.select(["lang", "ticket"]).append_column(
            "vectors", pa.array(vectors, pa.list_(pa.binary()))
        )


def _fit_pair(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("ticket", "ascending"), ("side", "ascending")])
    entries = [
        np.frombuffer(vector, _SPARSE_ENTRY_DTYPE)
        for vector in iter_texts(pc.list_flatten(examples["vectors"]))
    ]
    vectors = [
        (entry["place"].astype(np.int32), entry["value"].astype(np.float32))
        for entry in entries
    ]
    labels = (
        examples["side"].take(pc.list_parent_indices(examples["vectors"])).to_pylist()
    )
    return pa.table(
        {
            "pair": examples["pair"][:1],
            "weights": [fit_svm(vectors, labels, _DIMENSIONS).tobytes()],
        }
    )


def _sample_training_examples(documents: DataFrame, per_language: int) -> DataFrame:
    """Sample, encode and randomly rank each language's texts. Only slightly more than needed pass the scan filter."""
    fractions = materialize(
        documents.groupBy("lang").agg(
            (1.2 * per_language / F.count("*")).alias("chance")
        )
    )
    candidates = documents.select(
        "lang", "text", lottery("doc_id", "text").alias("ticket")
    )
    sampled = (
        skew_safe_join(candidates, fractions, "lang", "ticket")
        .filter("ticket < chance")
        .filter(F.col("text").rlike(_LETTER))
    )
    examples = sampled.mapInArrow(
        _encode_examples, "lang string, ticket double, vectors array<binary>"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    return materialize(
        examples.dropDuplicates(["lang", "ticket"]).withColumn("number", row_number)
    )


def fit_language_model(
    documents: DataFrame,
    per_language: int = TRAINING_DOCUMENTS,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel | None:
    """Train on the documents that have a ``lang`` and a letter in their ``text``. Return None if there are none.

    One SVM is trained for each pair of families and for each pair of languages within a family. Each is fitted
    in its own task on a sample of at most ``per_language`` full texts per class; a family's quota is split evenly
    among its languages. Duplicate rows count once, and ``doc_id`` is only used for sampling.
    """
    sample = _sample_training_examples(documents, per_language)
    langs_by_family = defaultdict(list)
    # This many languages exceed MAX_PAIRS under any grouping and are rejected below, so there is no need to fetch more.
    for (lang,) in sorted(sample.select("lang").distinct().take(MAX_PAIRS + 2)):
        langs_by_family[families.get(lang, lang)].append(lang)
    if not langs_by_family:
        return None
    # One group of classes for the families (key None) and one within each family. Each class maps to its languages.
    class_groups = {None: langs_by_family} | {
        family: {lang: [lang] for lang in langs}
        for family, langs in langs_by_family.items()
    }
    pairs = [
        (group, pair)
        for group, classes in class_groups.items()
        for pair in combinations(classes, 2)
    ]
    if len(pairs) > MAX_PAIRS:
        raise ValueError(
            f"These languages need over {MAX_PAIRS} pairs; group them into families"
        )
    assignments = [
        (
            pair_id,
            lang,
            label,
            math.ceil(per_language / len(class_groups[group][class_name])),
        )
        for pair_id, (group, pair) in enumerate(pairs)
        for class_name, label in zip(pair, (1, -1), strict=True)
        for lang in class_groups[group][class_name]
    ]
    assignments = create_local_dataframe(
        documents.sparkSession,
        assignments,
        StructType.fromDDL("pair int, lang string, side int, quota int"),
    )
    examples = sample.join(F.broadcast(assignments), "lang").filter("number <= quota")
    pair_weights = dict(
        examples.groupBy("pair")
        .applyInArrow(_fit_pair, "pair int, weights binary")
        .collect()
    )

    def build_classifier(group: str | None) -> OneVersusOne:
        group_weights = {
            pair: pair_weights[pair_id]
            for pair_id, (pair_group, pair) in enumerate(pairs)
            if pair_group == group
        }
        weights = np.frombuffer(b"".join(group_weights.values()), np.float32).reshape(
            len(group_weights), _DIMENSIONS
        )
        return OneVersusOne(
            list(class_groups[group]),
            list(group_weights),
            np.ascontiguousarray(weights.T),
        )

    return LanguageModel(
        build_classifier(None),
        {family: build_classifier(family) for family in langs_by_family},
    )


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``language``: the ``code`` and ``family`` predicted from the full ``text``, and a ``score`` from 0 to 1.

    If the text is null or has no letters, or ``model`` is None, the result is ``und`` with a null family and score 0.
    Rows, including duplicates, are classified independently without a shuffle, and other columns are preserved.
    Voting ties go to the class with the smallest losing margin, then to the first by name.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    result_type = pa.struct(
        {"code": pa.string(), "family": pa.string(), "score": pa.float64()}
    )

    @F.arrow_udf("code string, family string, score double")
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        classifier = model_broadcast.value
        rows = zip(
            iter_texts(pc.utf8_lower(texts)), has_letter.to_pylist(), strict=True
        )
        return pa.array(
            [
                (
                    classifier.predict(text)
                    if classifier and is_valid
                    else (UNDETERMINED, None, 0.0)
                )
                for text, is_valid in rows
            ],
            result_type,
        )

    return documents.withColumn(
        "language", identify("text", F.col("text").rlike(_LETTER))
    )
