"""Row hashes for identifying records in a feed with no primary key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def _serialize_field(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        # Length-prefix strings so their content can't be mistaken for a delimiter or a null.
        value = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
    elif isinstance(field.dataType, DoubleType):
        # Adding zero normalizes -0.0 to 0.0, so equal values get the same hash.
        value = value + 0.0
    return F.coalesce(value.cast("string"), F.lit(""))


def row_md5(schema: StructType) -> Column:
    """Return the MD5 of an unambiguous serialization of all columns. The result depends only on their values."""
    return F.md5(F.concat_ws("|", *map(_serialize_field, schema)))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the given columns. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
