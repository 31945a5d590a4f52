"""Captures are matched against the list entries in effect at fetch time. All URLs are synthetic."""

import random
from datetime import datetime, timedelta

from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, uses_python_udf, with_clashing_columns
from tripledger.llm.url_lists import (
    ALLOW,
    BLOCK,
    flag_blocked_captures,
    validity_intervals,
)

ENTRY_SCHEMA = "list_name string, effect string, pattern string, dated timestamp_ntz, listed boolean, expires timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def make_entry(pattern, dated, listed=True, expires=None, effect=BLOCK, name="list"):
    return name, effect, pattern, day(dated), listed, day(expires)


def find_effective_entry(entries, host, path, as_of):
    """Replay the entries up to ``as_of`` and return the effect, list name and pattern of the most specific match."""
    latest = {}
    for entry in sorted(
        entries, key=lambda entry: (entry[3], entry[4], entry[5] or datetime.max)
    ):
        if entry[3] <= as_of:
            latest[entry[:3]] = entry
    matches = []
    for name, effect, pattern, _, listed, expires in latest.values():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}")
            and path.split("/")[: len(segments)] == segments
        )
        if is_match and listed and as_of < (expires or datetime.max):
            matches.append((-domain.count("."), -len(segments), effect, name, pattern))
    return min(matches)[2:] if matches else (None, None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        make_entry("A.example", 0),
        make_entry("https://a.example/", 100, listed=False),
    ]
    entries.append(make_entry("a.example", 200, expires=210))
    entries += [
        make_entry("b.example", 5, expires=9),
        make_entry("b.example", 5, listed=False),
        *[make_entry("b.example", 5)] * 2,
    ]
    entries += [
        make_entry("c.example", 1, listed=False),
        make_entry("d.example", 5, expires=5),
        make_entry("e.example", None),
    ]
    entries += [
        make_entry(None, 1),
        make_entry("", 1),
        make_entry("f.example", 1, listed=None),
        make_entry("g.example", 1, effect=None),
    ]
    intervals_df = validity_intervals(
        with_clashing_columns(
            create_df(spark, entries, ENTRY_SCHEMA), "labels", "valid_to"
        )
    )
    expected = [
        ("a.example", day(0), day(100)),
        ("a.example", day(200), day(210)),
        ("b.example", day(5), None),
    ]
    assert_same_rows(intervals_df.select("pattern", "valid_from", "valid_to"), expected)


def test_random_histories_match_reference_implementation(spark, any_join):
    rng = random.Random(0)
    hosts = ["a.example", "m.a.example", "ma.example", "b.example"]
    paths = ["", "x", "x/y", "xy"]
    entries = [
        make_entry(
            f"{rng.choice(hosts)}/{rng.choice(paths)}".rstrip("/"),
            dated := rng.randrange(0, 400, 10),
            rng.random() < 0.6,
            rng.choice([None, dated + 20, dated + 90]),
            rng.choice([BLOCK, BLOCK, ALLOW]),
            rng.choice(["one", "two"]),
        )
        for _ in range(150)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-10, 500, 5)))
        for _ in range(600)
    ]
    captures_df = create_df(
        spark,
        [(f"http://{host}/{path}", time) for host, path, time in fetches],
        CAPTURE_SCHEMA,
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_df(spark, entries, ENTRY_SCHEMA)
    )
    expected = [
        (
            f"http://{host}/{path}",
            time,
            *find_effective_entry(entries, host, path, time),
        )
        for host, path, time in fetches
    ]
    actual_df = flagged_df.select(
        "url", "fetched_at", "listing.effect", "listing.list_name", "listing.pattern"
    )
    assert_same_rows(actual_df, expected)
    assert not uses_python_udf(flagged_df)


def test_url_and_timestamp_edge_cases(spark):
    entries = [
        make_entry("bad.example/a b", 0),
        make_entry("192.0.2.1", 0, name=None),
        make_entry("2.7", 0),
        make_entry("[::1]", 0),
    ]
    blocked = [
        "HTTPS://me:pw@WWW.Bad.Example.:8080//x/../a%20b/./c?q#f",
        "bad.example/a%20b/" + "z/" * 50_000,
    ]
    blocked += ["http://192.0.2.1/%", "http://192.0.2.1/%", "http://[::1]:80/"]
    allowed = [
        None,
        "",
        "not a url",
        "http:///a",
        "http://192.0.2.7",
        "http://bad.example@ok.example/a%20b",
    ]
    rows = [(url, day(0), url in blocked) for url in blocked + allowed] + [
        (blocked[0], None, False)
    ]
    captures_df = with_clashing_columns(
        create_df(spark, [row[:2] for row in rows], CAPTURE_SCHEMA),
        "pattern",
        "capture",
        "blocked",
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_df(spark, entries, ENTRY_SCHEMA)
    )
    assert_same_rows(flagged_df.select("url", "fetched_at", "blocked"), rows)


def test_empty_tables(spark):
    captures_df = create_df(spark, [("a.example", day(1))], CAPTURE_SCHEMA)
    entries_df = create_df(spark, [make_entry("a.example", 0)], ENTRY_SCHEMA)
    assert_same_rows(
        flag_blocked_captures(captures_df, entries_df.limit(0)),
        [("a.example", day(1), False, None)],
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
