"""Trip history is the same regardless of how deliveries are batched or replayed."""

import pytest

from tests.compare import assert_same_rows
from tests.reads import count_reads, with_read_counter
from tests.rows import at, attach, create_df, raw_row, resent_row, values
from tripledger.operators import row_sets
from tripledger.plans.history import extend_history, trips_as_of
from tripledger.schedule import YEAR_2021
from tripledger.schemas import DELIVERY_SCHEMA
from tripledger.scratch import checkpointed

MAY, JUNE, JULY, AUGUST = (f"2021-0{month}-01" for month in (5, 6, 7, 8))
DELIVERED_TIPS = [
    (MAY, 2.0),
    (JUNE, 3.0),
    (JUNE, 3.0),
    (JUNE, 4.0),
    (JULY, 4.0),
    (AUGUST, 2.0),
]
VALIDITY_RANGES = [
    (2.0, None, JUNE),
    (3.0, JUNE, JULY),
    (4.0, JUNE, AUGUST),
    (2.0, AUGUST, None),
    (-2.0, None, None),
]


def extend_history_with_tips(warehouse, tips):
    deliveries = [
        resent_row(delivered_at, vendorid=None, tip_amount=tip)
        for delivered_at, tip in tips
    ]
    return extend_history(
        warehouse, create_df(warehouse.spark, deliveries, DELIVERY_SCHEMA), YEAR_2021
    )


def test_new_deliveries_extend_history_and_replays_are_idempotent(warehouse):
    attach(
        warehouse,
        [raw_row(vendor_id=None)] * 2
        + [raw_row(vendor_id=None, tip_amount=-2.0, total_amount=-15.8)],
    )
    extend_history_with_tips(warehouse, DELIVERED_TIPS[:4])
    history = extend_history_with_tips(warehouse, DELIVERED_TIPS[4:])
    expected = [(tip, at(start), at(end)) for tip, start, end in VALIDITY_RANGES]
    assert_same_rows(
        history.read().select("tip_amount", "valid_from", "valid_to"), expected
    )
    assert (
        extend_history_with_tips(warehouse, DELIVERED_TIPS).version == history.version
    )

    snapshots = [
        values(trips_as_of(warehouse, at(as_of)), "tip_amount")
        for as_of in (MAY, JUNE, JULY, "2030-01-01")
    ]
    assert snapshots == [[-2.0, 2.0], [-2.0, 3.0, 4.0], [-2.0, 4.0], [-2.0, 2.0]]


@pytest.mark.parametrize(
    "words", [row_sets.FILTER_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_validity_ranges_are_recomputed_only_for_delivered_trips(
    warehouse, monkeypatch, any_join, words
):
    row_counts = []

    def checkpoint_spy(df):
        df = checkpointed(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(row_sets, "FILTER_WORDS", words)
    monkeypatch.setattr("tripledger.plans.history.checkpointed", checkpoint_spy)
    unchanged_rows = [
        raw_row(minutes=minutes, tip_amount=9.0) for minutes in (None, *range(200))
    ]
    resent_durations = [None, *range(29)]
    attach(
        warehouse,
        unchanged_rows
        + [raw_row(minutes=minutes, vendor_id=None) for minutes in resent_durations],
    )
    deliveries = [
        resent_row(MAY, minutes=minutes, vendorid=None, tip_amount=3.0)
        for minutes in resent_durations
    ]
    history = extend_history(
        warehouse, create_df(warehouse.spark, deliveries, DELIVERY_SCHEMA), YEAR_2021
    )
    expected = [(2.0, None, at(MAY)), (3.0, at(MAY), None)] * len(resent_durations) + [
        (9.0, None, None)
    ] * len(unchanged_rows)
    assert_same_rows(
        history.read().select("tip_amount", "valid_from", "valid_to"), expected
    )
    assert max(row_counts) == 2 * len(resent_durations)


def test_extend_history_scans_deliveries_once_and_does_not_sample_history(
    spark, warehouse, monkeypatch
):
    trips = [raw_row(minutes=minutes, vendor_id=None) for minutes in range(20)]
    attach(warehouse, trips)
    history_reads = count_reads(extend_history_with_tips(warehouse, []), monkeypatch)
    delivery_reads = spark.sparkContext.accumulator(0)
    deliveries_df = create_df(
        spark, [resent_row(MAY, vendorid=None, tip_amount=3.0)], DELIVERY_SCHEMA
    )
    history = extend_history(
        warehouse, with_read_counter(deliveries_df, delivery_reads), YEAR_2021
    )
    assert (delivery_reads.value, history_reads.value) == (1, 3 * len(trips))
    assert history.read().count() == len(trips) + 1


def test_skips_stale_deliveries_and_retains_trips_with_null_pickup(warehouse):
    attach(
        warehouse,
        [
            raw_row(vendor_id=None),
            raw_row(None, tip_amount=9.0, store_and_fwd_flag=None),
        ]
        * 2,
    )
    extend_history_with_tips(warehouse, [(JUNE, 3.0)])
    history = extend_history_with_tips(
        warehouse,
        [(MAY, 4.0), (JUNE, 5.0), (JULY, 3.0), (AUGUST, None), (AUGUST, None)],
    )
    validity_ranges = [
        (2.0, None, JUNE),
        (3.0, JUNE, AUGUST),
        (None, AUGUST, None),
        (9.0, None, None),
    ]
    expected = [(tip, at(start), at(end)) for tip, start, end in validity_ranges]
    assert_same_rows(
        history.read().select("tip_amount", "valid_from", "valid_to"), expected
    )
