"""Access to the tables stored in the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.operators.summaries import GRAINS, Grain
from tripledger.schemas import INT, LONG, RAW_SCHEMA, summary_schema
from tripledger.sources.tables import Table
from tripledger.sources.trip_table import TripTable

RAW_TABLE = "raw_trip_data"
STAGING_TABLE = "staged_trips"
ARCHIVE_TABLE = "archived_trips"


class Warehouse:
    """Opens tables at their latest version. It is stateless, so any run can resume another's work.

    Summary tables store counts as ``int`` and fail on overflow. For more than two billion trips or passengers in a
    month, create them with ``wide_counts``. Existing tables keep their types.
    """

    def __init__(
        self, spark: SparkSession, path: str, wide_counts: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self._count_type = LONG if wide_counts else INT

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists."""
        return (TripTable if name == RAW_TABLE else Table)(
            self.spark, f"{self.path}/{name}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name. ``ARCHIVE_TABLE`` resolves to the raw table's archive."""
        return (
            self.raw().read_archive()
            if name == ARCHIVE_TABLE
            else self.table(name).read()
        )

    def staging(self) -> Table:
        """Return the staging table, which exists only during a run or after a failed one."""
        return self.table(STAGING_TABLE)

    def trips(self, name: str, schema: StructType = RAW_SCHEMA) -> TripTable:
        """Return a trip table partitioned by load interval, creating it if missing."""
        table = TripTable(self.spark, f"{self.path}/{name}")
        table.create(schema)
        return table

    def raw(self) -> TripTable:
        """Return the raw table, creating it if missing."""
        return self.trips(RAW_TABLE)

    def summary(self, grain: Grain) -> Table:
        """Return the daily or monthly summary table, creating it if missing."""
        table = self.table(grain.table)
        table.create(summary_schema(grain.key_type, self._count_type))
        return table

    def create_tables(self) -> None:
        """Create the raw, daily and monthly tables if they don't exist."""
        self.raw()
        for grain in GRAINS:
            self.summary(grain)
