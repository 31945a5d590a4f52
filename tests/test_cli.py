"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import pyarrow.parquet as pq
import pytest
from tests.rows import (
    ZONE_SCHEMA,
    arrow_table,
    feed_row,
    write_landing_files,
    raw_row,
    resent_row,
    values,
    write_file,
)
from tripledger import catalog
from tripledger.cli import main
from tripledger.schemas import DELIVERY_SCHEMA, SOURCE_SCHEMA

MARCH = ["--first-day=2021-03-01", "--last-day=2021-03-31"]


@pytest.fixture
def tables(warehouse):
    return f"--warehouse={warehouse.path}"


@pytest.fixture
def files(landing):
    return f"--landing={landing.base}"


@pytest.fixture
def parquet_option(tmp_path):
    def write(name, rows, schema):
        write_file(tmp_path / f"{name}.parquet", arrow_table(rows, schema))
        return f"--{name}={tmp_path / name}.parquet"

    return write


@pytest.mark.parametrize(
    ("command", "schema", "table", "row_count"),
    [
        ("watch-deliveries", DELIVERY_SCHEMA, "delivery_log", 1),
        ("watch-distinct", DELIVERY_SCHEMA, "distinct_trips", 1),
        ("watch-totals", SOURCE_SCHEMA, "source_interval_totals", 1),
        ("watch-demand", SOURCE_SCHEMA, "borough_demand", 3),
    ],
)
def test_streaming_commands_populate_target_tables(
    warehouse, tables, parquet_option, tmp_path, command, schema, table, row_count
):
    write_file(
        tmp_path / "inbox" / "first.parquet",
        arrow_table([raw_row() | resent_row("2021-05-01")] * 2, schema),
    )
    options = {
        "watch-deliveries": MARCH,
        "watch-demand": [parquet_option("zones", [], ZONE_SCHEMA)],
    }
    assert (
        main(
            [
                command,
                tables,
                f"--inbox={tmp_path}/inbox",
                "--files-per-batch=1",
                *options.get(command, []),
            ]
        )
        == 0
    )
    assert warehouse.table(table).read().count() == row_count


def test_quarantined_rows_are_shown_and_not_loaded(
    warehouse, landing, tables, files, parquet_option, capsys
):
    write_landing_files(landing, feed_row(), feed_row(dolocationid=3))
    zones_option = parquet_option(
        "zones", [{"location_id": n} for n in (1, 2)], ZONE_SCHEMA
    )
    clean_path = warehouse.path
    assert (
        main(
            ["quarantine", tables, files, zones_option, f"--clean-landing={clean_path}"]
        )
        == 0
    )
    assert (
        main(["show", "quarantined_trips", tables])
        == main(["catch-up", tables, f"--landing={clean_path}", *MARCH])
        == 0
    )
    assert capsys.readouterr().out.count("unknown_zone") == 2
    assert values(warehouse.raw().read(), "do_location_id") == [2]


def test_query_reads_live_data_and_writes_full_result(landing, files, tmp_path):
    write_landing_files(landing, feed_row(), feed_row(), feed_row("2021-04-10"))
    assert main(["run", files, f"--warehouse={landing.base}", "--date=2021-03-01"]) == 0
    assert (
        main(
            [
                "query",
                "load_report",
                f"--data={landing.base}",
                f"--output={tmp_path}/result",
            ]
        )
        == 0
    )
    report = pq.read_table(tmp_path / "result").to_pandas()
    assert (len(report), report.source_rows.sum(), report.present_rows.sum()) == (
        365,
        3,
        1,
    )


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.endswith(".")] == list(
        catalog.queries()
    )


def test_expected_failures_print_single_line_errors(
    spark, tables, files, tmp_path, capsys
):
    assert main(["run", tables, files, "--date=2021-03-01"]) == 1
    assert main(["show", "no_such_table", tables]) == 1
    assert main(["query", "interval_guard", f"--data={tmp_path}/nowhere"]) == 1
    assert [
        line.partition(":")[0] for line in capsys.readouterr().err.splitlines()
    ] == ["tripledger"] * 3
