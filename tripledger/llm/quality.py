"""Document quality scoring with attention over passages, trained on document-level labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.attention import AttentionModel, fit_attention
from tripledger.llm.buffers import iter_chunks, iter_texts, flat_bytes
from tripledger.llm.frames import bounded_sample, materialize
from tripledger.llm.passages import NUM_FEATURES, encode_passages

TRAINING_DOCUMENTS = 8000
TRAINING_PASSAGES = 48
_CHUNK_BYTES = 2 * 2**20


def _training_bag(text: Column, max_passages: int) -> Column:
    @F.arrow_udf("binary")
    def encode_bags(texts: pa.Array) -> pa.Array:
        vectors, passage_counts = encode_passages(texts)
        bags = np.split(vectors, np.cumsum(passage_counts))[:-1]
        return pa.array(
            [bag[:: -(-len(bag) // max_passages)].tobytes() for bag in bags],
            pa.binary(),
        )

    return encode_bags(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_passages: int = TRAINING_PASSAGES,
) -> AttentionModel | None:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1), or return None if no document is labelled.

    The model is fitted on a sample of at most ``max_documents`` labelled documents, each with at most
    ``max_passages`` evenly spaced passages: 140 MB at the defaults, regardless of corpus size. Null ids and other
    quality values are ignored. Multiple labels for an id are averaged, and duplicate documents count once.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    matched_labels = materialize(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(matched_labels, "doc_id", max_documents)
    )
    encoded = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    encoded = encoded.withColumn("bag", _training_bag(F.col("text"), max_passages))
    sample = (
        encoded.groupBy("doc_id", "quality")
        .agg(F.min("bag").alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not sample.num_rows:
        return None
    bags = [
        np.frombuffer(bag, np.float16).reshape(-1, NUM_FEATURES)
        for bag in iter_texts(sample["bag"])
    ]
    return fit_attention(bags, sample["quality"].to_numpy())


def quality(text: Column, model: AttentionModel | None) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and its ``attention`` weights in passage order.

    All passages are scored, without truncation. The score depends only on the text, so identical texts get the same
    score and no shuffle is needed. A null text is treated as empty. If ``model`` is None, as after fitting on empty
    tables, every text scores 1.
    """
    if model is None:
        return F.struct(
            F.lit(1.0).alias("score"), F.array().cast("array<float>").alias("attention")
        )

    @F.arrow_udf("score double, attention array<float>")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores, attention = [], []
        for rows, _, _ in iter_chunks(*flat_bytes(texts), _CHUNK_BYTES):
            vectors, passage_counts = encode_passages(texts[rows])
            result = model.apply(vectors, passage_counts)
            scores += result.scores.tolist()
            attention += np.split(
                result.attention.astype(np.float32), np.cumsum(passage_counts)
            )[:-1]
        columns = [
            pa.array(scores, pa.float64()),
            pa.array(attention, pa.list_(pa.float32())),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "attention"])

    return score_texts(text)
