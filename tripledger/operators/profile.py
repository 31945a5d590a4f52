"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tripledger.functions.numbers import nan_to_null


def _count_non_missing(name: str, data_type: DataType) -> Column:
    value = F.col(name)
    return F.count(
        nan_to_null(value) if isinstance(data_type, DoubleType | FloatType) else value
    )


def column_profile(df: DataFrame, *keys: str) -> DataFrame:
    """Return each column's name, type, row count and count of non-null, non-NaN values in a single scan."""
    # Use positional aliases, since a file may contain extra columns with arbitrary names.
    aliases = [
        field.name if field.name in keys else f"_{i}"
        for i, field in enumerate(df.schema)
    ]
    column_stats = [
        F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            _count_non_missing(name, field.dataType).alias("filled_count"),
        )
        for name, field in zip(aliases, df.schema, strict=True)
        if name not in keys
    ]
    profile = (
        df.toDF(*aliases).groupBy(*keys).agg(F.array(*column_stats).alias("columns"))
    )
    return profile.select(*keys, F.inline("columns"))
