"""Quarantine invalid trips before loading, since the load itself does not validate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.validation import count_by_rule, with_quarantine_reasons
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Warehouse

ACCEPTED_TABLE = "accepted_trips"
QUARANTINE_TABLE = "quarantined_trips"
COUNTS_TABLE = "quarantine_counts"


def quarantine_bad_trips(
    warehouse: Warehouse, source: DataFrame, zones: DataFrame
) -> DataFrame:
    """Write each source row to exactly one of the accepted and quarantine tables.

    Also stores and returns the quarantined row counts by file and rule.
    """
    validated = with_quarantine_reasons(source, zones)
    is_valid = F.col("reasons") == ""
    tables = {
        ACCEPTED_TABLE: validated.filter(is_valid).drop("reasons"),
        QUARANTINE_TABLE: validated.filter(~is_valid),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(tables[name]),
        tables,
    )
    counts_table = warehouse.table(COUNTS_TABLE)
    counts_table.replace(count_by_rule(warehouse.table(QUARANTINE_TABLE).read()))
    return counts_table.read()
