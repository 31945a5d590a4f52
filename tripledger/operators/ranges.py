"""Count trips in many overlapping time ranges without joining every trip to every range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.measures import pickup_date
from tripledger.functions.times import midnight, month_key, strict_date, strict_time
from tripledger.operators.joins import broadcast_if_small
from tripledger.schemas import PICKUP
from tripledger.scratch import checkpointed


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the file month and pickup range of each run request. Malformed arguments become null."""
    return requests.select(
        "run_id",
        month_key(strict_date(F.col("execution_date"))).alias("file_month"),
        strict_time(F.col("start_date")).alias("interval_start"),
        strict_time(F.col("end_date")).alias("interval_end"),
    )


class TimeSlots:
    """Non-overlapping time slots, split at every midnight and every range boundary.

    No boundary falls inside a slot, so a range contains either all of a slot's trips or none. Trips can then be
    counted once per slot, however much the ranges overlap.
    """

    def __init__(self, ranges: DataFrame) -> None:
        boundaries = ranges.select(
            F.explode(F.array("interval_start", "interval_end")).alias("cut")
        ).dropna()
        day = F.col("cut").cast("date")
        next_boundary = F.lead("cut").over(Window.partitionBy(day).orderBy("cut"))
        slots = boundaries.distinct().select(
            day.alias("cut_date"),
            "cut",
            F.coalesce(next_boundary, midnight(F.date_add(day, 1))).alias("next_cut"),
        )
        self._slots = broadcast_if_small(checkpointed(slots))

    def assign(self, trips: DataFrame) -> DataFrame:
        """Add ``slot``, the start time of the slot containing each trip's pickup."""
        pickup = F.col(PICKUP)
        in_slot = [
            pickup_date() == F.col("cut_date"),
            pickup >= F.col("cut"),
            pickup < F.col("next_cut"),
        ]
        slot_start = F.coalesce("cut", midnight(pickup_date()))
        return trips.join(self._slots, in_slot, "left").select(
            *trips.columns, slot_start.alias("slot")
        )


def _month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def _explode_by_month(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``month`` it spans. Empty and reversed ranges are dropped."""
    start = F.col("interval_start")
    end = F.col("interval_end")
    months = F.sequence(
        _month_start(start), _month_start(end), F.expr("INTERVAL 1 MONTH")
    )
    return ranges.filter(start < end).withColumn("month", F.explode(months))


def join_covered_slots(ranges: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each range to the rows of ``slots`` whose ``slot`` falls within it."""
    slot = F.col("slot")
    in_range = [
        F.col("month") == _month_start(slot),
        slot >= F.col("interval_start"),
        slot < F.col("interval_end"),
    ]
    return _explode_by_month(ranges).join(slots, in_range).drop("month")


def _monthly_range_endpoints(ranges: DataFrame) -> DataFrame:
    """Return each range's endpoints per month, signed to add the running count at end and subtract it at start."""
    signs = {"interval_start": -1, "interval_end": 1}
    endpoints = [
        F.struct(F.col(bound).alias("at"), F.lit(sign).alias("sign"))
        for bound, sign in signs.items()
    ]
    return _explode_by_month(ranges).select(
        "run_id", "month", F.inline(F.array(*endpoints))
    )


def count_in_ranges(trips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``row_count`` for each range, excluding empty and reversed ranges.

    A range's count is the difference of two running counts. These reset each month, so a window partition
    contains only one month's slots and range endpoints, never individual trips.
    """
    slot_counts = (
        TimeSlots(ranges)
        .assign(trips.select(PICKUP).dropna())
        .groupBy(F.col("slot").alias("at"))
        .count()
    )
    timeline = slot_counts.withColumn("month", _month_start(F.col("at"))).unionByName(
        _monthly_range_endpoints(ranges), allowMissingColumns=True
    )
    # An endpoint has a null count, so it sorts before the slot that starts at the same timestamp.
    month_window = Window.partitionBy("month").orderBy("at", F.asc_nulls_first("count"))
    endpoints = timeline.withColumn("before", F.sum("count").over(month_window)).filter(
        F.col("sign").isNotNull()
    )
    return endpoints.groupBy("run_id").agg(
        F.zeroifnull(F.sum(F.col("sign") * F.col("before"))).alias("row_count")
    )
