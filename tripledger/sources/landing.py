"""The landing folder, where one Parquet file arrives for each month."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.files import HadoopFileSystem
from tripledger.functions.times import strict_month
from tripledger.operators.conform import align_schema, to_source_schema
from tripledger.session import run_concurrently
from tripledger.sources.parquet import read_trips

# Monthly file locations, relative to the base directory.
MONTH_DIR_TEMPLATE = "data/{month}"
MONTH_FILE_TEMPLATE = MONTH_DIR_TEMPLATE + "/yellow_tripdata_{month}.parquet"

# Placeholder month for rows with an invalid file_month. Only its file stores that column, and loads never read it.
_UNFILED = "unfiled"

# Column names that are mixed case in the source feed.
SOURCE_COLUMN_NAMES = (
    "VendorID",
    "RatecodeID",
    "Store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
)

# Spark error conditions that indicate a corrupt or invalid Parquet file.
_CORRUPT_FILE_ERROR_CONDITIONS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "PARQUET_TYPE_",
)


class CorruptFileError(OSError):
    """Raised when a monthly file is not valid Parquet."""


def union_monthly_files(dfs_by_month: Mapping[str, DataFrame]) -> DataFrame:
    """Align the schemas of one or more monthly files and union them, adding a ``file_month`` column.

    Each file is scanned separately with its month as a literal, so filters on the month have no per-row cost.
    """
    dfs_by_schema = defaultdict(list)
    for month, df in dfs_by_month.items():
        dfs_by_schema[df.schema].append(df.withColumn("file_month", F.lit(month)))
    return reduce(
        DataFrame.union,
        (align_schema(reduce(DataFrame.union, dfs)) for dfs in dfs_by_schema.values()),
    )


class LandingZone:
    """Monthly source files under a base directory.

    Each month is a single Parquet file or, for large months, a directory of part files with the same name. It must
    be published atomically with a rename.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.base = base_dir
        self._files = HadoopFileSystem(spark, base_dir)

    def path(self, month: str) -> str:
        return f"{self.base}/{MONTH_FILE_TEMPLATE.format(month=month)}"

    def has(self, month: str) -> bool:
        return self._files.exists(self.path(month))

    def months(self) -> list[str]:
        """List the months that have a file, in ascending order."""
        month_dirs = self._files.find(
            self.base,
            MONTH_DIR_TEMPLATE.format(month="[0-9][0-9][0-9][0-9]-[0-9][0-9]"),
        )
        return list(
            filter(self.has, (month_dir.rpartition("/")[2] for month_dir in month_dirs))
        )

    def read_file(self, month: str) -> DataFrame:
        """Read a monthly file with its original column names and types."""
        if not self.has(month):
            raise FileNotFoundError(f"No file for {month}: {self.path(month)}")
        with self.reporting_damage(month):
            return read_trips(self.spark, self.path(month))

    @contextmanager
    def reporting_damage(self, month: str) -> Iterator[None]:
        """Wrap read errors caused by the monthly file in ``CorruptFileError``. Cluster errors propagate unchanged."""
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            if any(
                condition in str(error) for condition in _CORRUPT_FILE_ERROR_CONDITIONS
            ):
                raise CorruptFileError(
                    f"The file for {month} can't be read: {self.path(month)}"
                ) from error
            raise

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read, align and union one or more months. Each is read with its own schema to handle schema drift."""
        months = list(months)
        return union_monthly_files(
            dict(
                zip(
                    months,
                    run_concurrently(self.spark, self.read_file, months),
                    strict=True,
                )
            )
        )

    def read_aligned(self) -> DataFrame:
        """Read all files with aligned schemas, including rows with an invalid ``file_month``."""
        dfs = [align_schema(self.read_file(_UNFILED))] if self.has(_UNFILED) else []
        if months := self.months():
            dfs.append(self.read_months(months))
        if not dfs:
            raise FileNotFoundError(f"No monthly files under {self.base}")
        return reduce(DataFrame.union, dfs)

    def read_all(self) -> DataFrame:
        """Read all files into the source schema. This is the inverse of ``publish``, except that NaN becomes null."""
        return to_source_schema(self.read_aligned())

    def publish(self, source_df: DataFrame) -> None:
        """Write ``source_df`` as monthly files, partitioned by ``file_month``, without a shuffle."""
        temp_dir = self._files.own_folder(f"{self.base}/_incoming-")
        renamed_df = source_df.withColumnsRenamed(
            {name.lower(): name for name in SOURCE_COLUMN_NAMES}
        )
        partition_key = F.coalesce(strict_month(F.col("file_month")), F.lit(_UNFILED))
        try:
            renamed_df.withColumn("file_month", partition_key).write.partitionBy(
                "file_month"
            ).parquet(temp_dir)
            months = [
                month_dir.removeprefix("file_month=")
                for month_dir in self._files.find(temp_dir, "file_month=*")
            ]
            if existing_months := [month for month in months if self.has(month)]:
                raise FileExistsError(
                    f"{self.base} already has files for {', '.join(existing_months)}"
                )
            if _UNFILED in months:
                renamed_df.filter(partition_key == _UNFILED).write.parquet(
                    f"{temp_dir}/file_month={_UNFILED}", mode="overwrite"
                )
            for month in months:
                self._files.make_folder(
                    f"{self.base}/{MONTH_DIR_TEMPLATE.format(month=month)}"
                )
                self._files.move(f"{temp_dir}/file_month={month}", self.path(month))
        finally:
            self._files.remove_own_folders()
