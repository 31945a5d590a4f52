"""Size-based join hints for DataFrames that are usually, but not always, small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES, _VALUE_BYTES = 32, 8


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(_ROW_BYTES),
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)) + _VALUE_BYTES
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError(
            f"The size of a {data_type.simpleString()} column can't be measured"
        )
    return F.lit(_VALUE_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. This triggers a job, so ``df`` should be cheap to compute."""
    total_bytes = df.agg(
        F.sum(_estimate_bytes(F.struct(*df.columns), df.schema))
    ).first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it fits the broadcast limit.

    Otherwise hint a sort-merge join, where adaptive query execution splits skewed partitions on the other side.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")
