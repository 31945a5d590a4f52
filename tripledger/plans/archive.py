"""Archive old intervals from the raw table, keeping them visible to summaries and later loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import pickup_date
from tripledger.operators.summaries import DAILY
from tripledger.plans.refresh import refresh_summaries
from tripledger.sources.warehouse import Warehouse


def archive_trips(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move raw rows with a pickup before ``cutoff`` to the archive unchanged, including duplicates.

    Rows with a null pickup stay in the raw table. The move is a single atomic commit, so an interrupted
    job can simply be rerun.
    """
    warehouse.raw().archive_before(cutoff)
    refresh_summaries(warehouse)


def summarize_archive_status(warehouse: Warehouse) -> DataFrame:
    """Return ``archived_rows``, ``live_rows`` and the daily summary's trip and fare totals for each pickup date."""
    raw = warehouse.raw()
    archived, live = (
        trips.groupBy(pickup_date().alias("date")).agg(F.count("*").alias(name))
        for name, trips in (
            ("archived_rows", raw.read_archive()),
            ("live_rows", raw.read()),
        )
    )
    summary = warehouse.summary(DAILY).read().select("date", "num_trips", "total_fares")
    metrics = archived.unionByName(live, allowMissingColumns=True).unionByName(
        summary, allowMissingColumns=True
    )
    return metrics.groupBy("date").agg(
        *(
            F.zeroifnull(F.max(name)).alias(name)
            for name in ("archived_rows", "live_rows")
        ),
        *(F.max(name).alias(name) for name in ("num_trips", "total_fares")),
    )
