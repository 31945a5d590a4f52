"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.joins import broadcast_if_small, fits_broadcast
from tripledger.scratch import create_scratch_dir
from tripledger.session import setting

# Arrow batches sent to Python use off-heap memory, and text data fills them up to whatever limit is set.
ARROW_BATCH_BYTES = 4_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it survives executor loss and has accurate size stats."""
    path = f"{create_scratch_dir(df.sparkSession, 'corpus')}/rows"
    with setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _PickledByValue:
    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model, pickling its classes by value; a plain broadcast pickles them by reference."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, *salt_by: str) -> DataFrame:
    """Add a ``salt`` column that spreads hot keys over all shuffle partitions and is deterministic across retries."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), F.lit(shuffle_partitions(df)))
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed on ``join_key``, to a ``lookup`` table that is cheap to read.

    The lookup table is broadcast if it is small enough. Otherwise both sides are salted, and each lookup row is
    replicated only for the salt values that occur with its key in ``df``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, how)
    salted = with_salt(df, salt_by)
    salted_lookup = (
        salted.select(join_key, "salt").distinct().join(lookup.hint("merge"), join_key)
    )
    return salted.join(salted_lookup.hint("merge"), [join_key, "salt"], how).drop(
        "salt"
    )


def document_key() -> Column:
    """Return a key that identifies a document even if ``doc_id`` is null or not unique. Only duplicates share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the keys in the ``document`` column of ``excluded``."""
    keys = broadcast_if_small(materialize(excluded.select("document").distinct()))
    return documents.join(keys, document_key() == keys["document"], "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lottery(*columns: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the given columns."""
    return F.pmod(F.xxhash64(F.lit("lottery"), *columns), F.lit(2**53)) / 2**53


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hashing their unique ``key``. A prefilter keeps the input to the sort small."""
    sample_value = lottery(key)
    return (
        df.filter(sample_value * df.count() < 2 * limit)
        .orderBy(sample_value)
        .limit(limit)
    )
