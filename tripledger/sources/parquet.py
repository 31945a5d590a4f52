"""Read Parquet files with nanosecond timestamps, such as those written by pandas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.times import from_epoch
from tripledger.operators.conform import numeric_time_columns


def _get_nanosecond_columns(spark: SparkSession, file_uri: str) -> set[str]:
    apache = spark._jvm.org.apache
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(file_uri))
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), path
    )
    fields = footer.getFileMetaData().getSchema().getFields()
    return {
        field.getName()
        for field in fields
        if "TIMESTAMP(NANOS" in str(field.getLogicalTypeAnnotation())
    }


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data, converting nanosecond pickup and dropoff columns to timezone-naive timestamps.

    Spark reads these columns as longs, so only the Parquet footer distinguishes them from plain numeric columns.
    """
    df = spark.read.parquet(path)
    if not (numeric_cols := numeric_time_columns(df.schema)):
        return df
    nanos_cols = _get_nanosecond_columns(spark, df.inputFiles()[0]).intersection(
        numeric_cols
    )
    return df.withColumns(
        {
            name: from_epoch(F.call_function("div", F.col(name), F.lit(1000)))
            for name in nanos_cols
        }
    )
