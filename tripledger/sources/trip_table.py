"""A table of raw trips, partitioned by period and load interval."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tripledger.functions.times import strict_month, wall_time
from tripledger.operators.admission import SCHEDULED_RULES, LoadRules
from tripledger.schedule import Interval, Schedule, in_intervals, storage_partition_day
from tripledger.schemas import PICKUP
from tripledger.session import create_local_dataframe, setting
from tripledger.sources.tables import ARCHIVE_FOLDER, DATA_FOLDER, Table

ANY_PERIOD = "*"

_PARTITION_COLUMNS = ("load_period", "load_day")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MIN_TASK_BYTES_PER_CORE = 2048
_RULES = "rules"
_AWAITED = "awaited"
_REPLACED = "replaced"
# Legacy manifests list replaced days and periods inline. These lists are still read, but never extended.
_LISTED_DAYS = "replaced_days"
_LISTED_PERIODS = "replaced_periods"
_REPLACEMENT_METADATA_KEYS = (_REPLACED, _LISTED_DAYS, _LISTED_PERIODS)
# Each row identifies a whole period, or one day of ANY_PERIOD. The row count is bounded by the date range.
_REPLACED_PARTITIONS_SCHEMA = (
    StructType().add("replaced_period", StringType()).add("replaced_day", DateType())
)


class RulesMismatchError(ValueError):
    """A load's rules differ from those of earlier loads, which would duplicate some trips."""


class Partition(NamedTuple):
    """A directory's partition values. None represents a period that isn't a valid month, or a null pickup time."""

    period: str | None
    day: date | None


def _parse_partition_day(value: str) -> date | None:
    return None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)


def _parse_partition(part: str) -> Partition:
    period, day = (folder.partition("=")[2] for folder in part.split("/")[-2:])
    return Partition(
        None if period == _NULL_PARTITION_VALUE else period, _parse_partition_day(day)
    )


def get_partition_days(parts: Collection[str]) -> set[date | None]:
    """Return the load days that have a partition directory in ``parts``."""
    return {_parse_partition(part).day for part in parts if not Table.is_attached(part)}


def collect_load_days(df: DataFrame, timestamp_col: str = PICKUP) -> set[date | None]:
    """Collect the distinct load days that ``df`` would be partitioned into. The date range bounds the result size."""
    return {
        day
        for (day,) in df.select(storage_partition_day(F.col(timestamp_col)))
        .distinct()
        .collect()
    }


def exclude_archived_parts(parts: Iterable[str]) -> list[str]:
    return [part for part in parts if not part.startswith(ARCHIVE_FOLDER)]


class TripTable(Table):
    """A partitioned table in which jobs read and overwrite only the partitions they need.

    Partition paths show which intervals are loaded. Attached data may contain any interval, so until compaction
    partitions it, it is scanned unless the caller can rule it out. Its replaced intervals and periods are tracked
    in a small Parquet table that is anti-joined on read.

    Archived trips are stored in separate directories. They are excluded from default reads, but lookups by
    interval or period still include them.
    """

    @property
    def has_attached(self) -> bool:
        return any(map(self.is_attached, self.parts))

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given parts, or all non-archived trips by default."""
        parts = exclude_archived_parts(self.parts) if parts is None else list(parts)
        restated_parts = self._restated(parts)
        # There are many directories, so list them with one task per core instead of one per directory.
        cores = self.spark.sparkContext.defaultParallelism
        with setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            cores,
        ):
            trips = super().read(part for part in parts if part not in restated_parts)
        for part in restated_parts:
            replaced_df = self._replaced(part)
            period = F.col("replaced_period")
            days_df = replaced_df.filter(period == ANY_PERIOD)
            periods_df = replaced_df.filter(period != ANY_PERIOD)
            day_matches = storage_partition_day(F.col(PICKUP)).eqNullSafe(
                F.col("replaced_day")
            )
            retained_df = (
                super()
                .read([part])
                .join(F.broadcast(days_df), day_matches, "left_anti")
            )
            trips = trips.union(
                retained_df.join(
                    F.broadcast(periods_df), F.col("trip_period") == period, "left_anti"
                )
            )
        return trips

    def read_archive(self) -> DataFrame:
        return self.read(part for part in self.parts if part.startswith(ARCHIVE_FOLDER))

    def read_with_archive(self) -> DataFrame:
        return self.read(self.parts)

    def parts_of_days(self, days: Collection[date | None]) -> list[str]:
        """Return the parts that may contain trips in the intervals starting on ``days``."""
        return [
            part
            for part in self.parts
            if self.is_attached(part) or _parse_partition(part).day in days
        ]

    def parts_of_period(self, period: str) -> list[str]:
        """Return the parts that may contain trips in a ``yyyy-MM`` period."""
        return [
            part
            for part in self.parts
            if self.is_attached(part) or _parse_partition(part).period == period
        ]

    def read_days(
        self, days: Collection[date | None], skip_attached: bool = False
    ) -> DataFrame:
        """Read the intervals starting on ``days``. Skip attached data only if it has no trips in them."""
        parts = [
            part
            for part in self.parts_of_days(days)
            if not (skip_attached and self.is_attached(part))
        ]
        return self.read(parts).filter(in_intervals(F.col(PICKUP), days))

    def read_interval(self, interval: Interval) -> DataFrame:
        """Read the trips picked up within an arbitrary time range."""
        return self.read(self._parts_within(interval)).filter(
            interval.holds(F.col(PICKUP))
        )

    def empty_days(
        self, schedule: Schedule, totals: DataFrame | None = None
    ) -> set[date]:
        """Return the scheduled days whose interval has no trips.

        Pass interval ``totals`` to avoid scanning attached data. They must match this exact table version.
        """
        missing_days = set(schedule.days()) - get_partition_days(self.parts)
        if missing_days and self.has_attached:
            missing_days -= (
                collect_load_days(self.read_days(missing_days))
                if totals is None
                else collect_load_days(totals, "interval_start")
            )
        return missing_days

    def adopt(self, rules: LoadRules | None) -> LoadRules:
        """Return the table's load rules, raising on a mismatch. A first load stores ``rules`` with the next commit."""
        table_rules = (
            LoadRules(**self.notes[_RULES])
            if _RULES in self.notes
            else rules or SCHEDULED_RULES
        )
        if rules and rules != table_rules:
            raise RulesMismatchError(
                f"{self.path} is loaded with {table_rules}, not with {rules}"
            )
        self.note_rules(table_rules)
        return table_rules

    def note_rules(self, rules: LoadRules) -> None:
        """Set the load rules to persist with the next commit."""
        self.notes = self.notes | {_RULES: asdict(rules)}

    @property
    def awaited(self) -> dict[date, str]:
        """The missing month for each interval that was loaded from only one of its two source files."""
        return {
            date.fromisoformat(day): month
            for day, month in self.notes.get(_AWAITED, {}).items()
        }

    def note_awaited(
        self, days: Collection[date], missing_months: Mapping[date, str]
    ) -> None:
        """Record which of ``days`` are still missing a source file, to persist with the next commit."""
        unchanged = {
            day: month for day, month in self.awaited.items() if day not in days
        }
        self.notes = self.notes | {
            _AWAITED: {
                str(day): month
                for day, month in (unchanged | dict(missing_months)).items()
            }
        }

    def prepare_in_one_pass(self, df: DataFrame) -> list[str]:
        """Like ``prepare``, for a DataFrame that is too expensive to evaluate twice."""
        self._schema_after_adding(df)
        return self._write(df, one_pass=True)

    def replace_days(
        self, days: Collection[date | None], df: DataFrame, one_pass: bool = False
    ) -> None:
        """Replace the intervals starting on ``days`` with ``df``, without rewriting other trips."""
        new_parts = self.prepare_in_one_pass(df) if one_pass else self.prepare(df)
        self._replace_days(self.parts_of_days(days), days, new_parts)

    def replace_period(self, period: str, df: DataFrame) -> None:
        """Replace a ``yyyy-MM`` period with ``df``, without rewriting other trips."""
        self._replace(
            self.parts_of_period(period), {Partition(period, None)}, self.prepare(df)
        )

    def archive_before(self, cutoff: datetime) -> None:
        """Archive the trips picked up before ``cutoff`` in a single commit."""
        is_before_cutoff = F.col(PICKUP) < wall_time(cutoff)
        candidates_df = self.read(
            exclude_archived_parts(self._parts_within(Interval(datetime.min, cutoff)))
        )
        new_parts = self._write(
            candidates_df.filter(is_before_cutoff), ARCHIVE_FOLDER, one_pass=True
        )
        days = get_partition_days(new_parts)
        # Only the interval spanning the cutoff and the null load day partition can be partially archived.
        if partial_days := {
            day for day in days if day is None or cutoff < Interval.starting_on(day).end
        }:
            is_retained = in_intervals(
                F.col(PICKUP), partial_days
            ) & ~is_before_cutoff.eqNullSafe(True)
            new_parts += self._write(
                self.read(
                    exclude_archived_parts(self.parts_of_days(partial_days))
                ).filter(is_retained),
                one_pass=True,
            )
        if days:
            self._replace_days(
                exclude_archived_parts(self.parts_of_days(days)), days, new_parts
            )

    def changes_since(self, version: int | None) -> set[Partition] | None:
        """Return the partitions changed since ``version``, or None if they can't be determined."""
        if version is None or version > self.version:
            return None
        previous = TripTable(self.spark, self.path, version)
        changed_parts = set(self.parts) ^ set(previous.parts)
        if any(map(self.is_attached, changed_parts)):
            return None
        replaced = set()
        if any(
            self.notes.get(key) != previous.notes.get(key)
            for key in _REPLACEMENT_METADATA_KEYS
        ):
            for part in self._restated(self.parts):
                replaced.update(
                    map(
                        Partition._make,
                        self._replaced(part)
                        .subtract(previous._replaced(part))
                        .collect(),
                    )
                )
        if any(partition.period != ANY_PERIOD for partition in replaced):
            return None
        return {*map(_parse_partition, changed_parts), *replaced}

    def unused_folders(self) -> list[str]:
        active_folders = {
            f"{self.path}/{folder}" for folder in self.notes.get(_REPLACED, {}).values()
        }
        return [
            folder
            for folder in super().unused_folders()
            if folder not in active_folders
        ]

    def _restated(self, parts: Iterable[str]) -> list[str]:
        return [
            part
            for part in parts
            if any(
                part in self.notes.get(key, {}) for key in _REPLACEMENT_METADATA_KEYS
            )
        ]

    def _replaced(self, part: str) -> DataFrame:
        """Return the days and periods that have been replaced in an attached part."""
        if folder := self.notes.get(_REPLACED, {}).get(part):
            return self.spark.read.schema(_REPLACED_PARTITIONS_SCHEMA).parquet(
                f"{self.path}/{folder}"
            )
        days = [
            (ANY_PERIOD, _parse_partition_day(value))
            for value in self.notes.get(_LISTED_DAYS, {}).get(part, [])
        ]
        periods = [
            (period, None)
            for period in self.notes.get(_LISTED_PERIODS, {}).get(part, [])
        ]
        return create_local_dataframe(
            self.spark, days + periods, _REPLACED_PARTITIONS_SCHEMA
        )

    def _parts_within(self, interval: Interval) -> list[str]:
        spans = {
            day: Interval.starting_on(day)
            for day in get_partition_days(self.parts) - {None}
        }
        days = {
            day
            for day, span in spans.items()
            if span.start < interval.end and interval.start < span.end
        }
        return self.parts_of_days(days | {None})

    def _replace_days(
        self, parts: list[str], days: Collection[date | None], new_parts: list[str]
    ) -> None:
        self._replace(parts, {Partition(ANY_PERIOD, day) for day in days}, new_parts)

    def _replace(
        self, parts: list[str], partitions: set[Partition], new_parts: list[str]
    ) -> None:
        """Replace the managed ``parts`` with ``new_parts``, and mark ``partitions`` as replaced in attached ones."""
        replacement_paths = dict(self.notes.get(_REPLACED, {}))
        managed_parts = {part for part in parts if not self.is_attached(part)}
        for part in parts:
            if partitions and part not in managed_parts:
                replaced_df = self._replaced(part).union(
                    create_local_dataframe(
                        self.spark, partitions, _REPLACED_PARTITIONS_SCHEMA
                    )
                )
                folder = self._files.own_folder(f"{self.path}/{DATA_FOLDER}")
                replaced_df.coalesce(1).distinct().write.parquet(folder)
                replacement_paths[part] = folder.removeprefix(f"{self.path}/")
        self.commit(
            [part for part in self.parts if part not in managed_parts] + new_parts,
            {_REPLACED: replacement_paths},
        )

    def _publish(
        self, schema: StructType | None, parts: list[str], metadata: dict
    ) -> None:
        """Commit a new version, dropping replacement metadata for parts that are no longer attached."""
        replacement_metadata = {
            key: {
                part: replaced
                for part, replaced in metadata[key].items()
                if part in parts
            }
            for key in metadata.keys() & _REPLACEMENT_METADATA_KEYS
        }
        super()._publish(schema, parts, metadata | replacement_metadata)

    def _write(
        self, df: DataFrame, prefix: str = DATA_FOLDER, one_pass: bool = False
    ) -> list[str]:
        """Range-partition and write ``df``, evaluating it twice. ``one_pass`` rebalances by load day instead."""
        day = storage_partition_day(F.col(PICKUP))
        if one_pass:
            # Adaptive query execution coalesces small intervals into one task and splits large ones across several.
            repartitioned_df = df.withColumn("load_day", day).hint(
                "rebalance", "load_day"
            )
        else:
            # Range partitioning on pickup time balances tasks despite skewed intervals, and gives each file a
            # narrow time range for data skipping. The partition ID salts rows with the same pickup time.
            repartitioned_df = df.repartitionByRange(
                PICKUP, F.spark_partition_id()
            ).withColumn("load_day", day)
        return super()._write(
            repartitioned_df.withColumn(
                "load_period", strict_month(F.col("trip_period"))
            ),
            prefix,
        )

    def _write_parts(self, df: DataFrame, folder: str) -> list[str]:
        sorted_df = df.sortWithinPartitions(*_PARTITION_COLUMNS, PICKUP)
        # Small writes across many intervals have per-file overhead, so they still benefit from several tasks.
        # Scale the minimum partition size with the cluster to avoid writing one tiny file per core.
        min_partition_bytes = (
            _MIN_TASK_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with setting(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            min_partition_bytes,
        ):
            sorted_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(
                f"{self.path}/{folder}"
            )
        return self._files.find(self.path, f"{folder}/load_period=*/load_day=*")
