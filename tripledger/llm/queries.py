"""Predefined queries that run the corpus operators on a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import (
    decontamination,
    language,
    licenses,
    neighbours,
    packing,
    pii,
    repeats,
    simhash,
    tokens,
)
from tripledger.llm.license_rules import COMMON_PHRASES
from tripledger.llm.quality import fit_quality_model, quality
from tripledger.sources.datasets import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
QUALITY_THRESHOLD = 0.7
QUERY_EVERY, NEIGHBOURS = 50, 5
PSEUDONYM_KEY_SETTING = "spark.tripledger.pii.secret"
# Fallback for trial runs with no configured key. It is public, so anyone can reverse its pseudonyms.
_DEFAULT_PSEUDONYM_KEY = "trial"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks for training sequences, each with a CRC-32 checksum of its ``ids``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_into_chunks(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def learned_quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Score ``text`` with a quality model trained on 75% of the labels, holding out the rest for evaluation."""
    return quality(
        F.col("text"),
        fit_quality_model(documents, labels.filter(~_is_quality_holdout())),
    )["score"]


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so pseudonyms have a public key and protect nothing",
            PSEUDONYM_KEY_SETTING,
        )
    return key or _DEFAULT_PSEUDONYM_KEY


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each document chunk."""
    chunks = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of those items' ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    score = learned_quality_score(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated text, its removed spans, and the coincidental duplicates that were kept."""
    deduplicated = repeats.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        flag_kept=True,
    )
    return deduplicated.withColumn("removed_chars", _total_span_length("removed"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every fiftieth vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, neighbours=NEIGHBOURS)
    return neighbours.nearest_neighbours(
        index, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    predictions = language.identify_language(
        documents, language.fit_language_model(documents.filter(~is_holdout))
    )
    language_code = F.col("language.code").alias("lang_pred")
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        language_code,
        "language.score",
        "language.family",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus the kinds and number of values replaced."""
    pseudonymized = pii.pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", "pii_kinds", F.size("pii_kinds").alias("n_replaced")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the four most common licences, and all labels assigned by the rules."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    documents = read_table(spark, data_dir, "documents")
    scanned = documents.select(
        "doc_id", licenses.scan_licenses(F.col("text")).alias("scan")
    )
    base_detections = F.filter(
        "scan.detections", lambda detection: detection["pattern"].isin(*COMMON_PHRASES)
    )
    accepted_detections = F.filter(
        "scan.detections", lambda detection: ~detection["suppressed"]
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(
            F.concat(base_detections["label"], accepted_detections["label"])
        ).alias("labels"),
        F.coalesce(F.array_max(accepted_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )
