"""Judging each capture of a page by the block and allow lists as they stood when it was fetched.

A list entry has a ``list_name``, an ``effect`` (``block`` or ``allow``), a ``pattern``, the time it is ``dated``,
whether the pattern is ``listed`` from then on or taken off, and when a listing ``expires``, if ever. A pattern
is a host, which covers its subdomains, and optionally a path, which covers everything below it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.frames import let, skew_safe_join, materialize
from tripledger.operators.joins import broadcast_if_small

BLOCK, ALLOW = "block", "allow"
# An optional scheme and user, the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*[^?#\s])?"
_IP_ADDRESS_PATTERN = r"^(\d+\.){3}\d+$|^\["
_LISTING_KEY = ("list_name", "effect", "pattern")


def _host_labels(url: Column) -> Column:
    """The labels of a lower-case host. An IP address is one label, since it has no parent domain."""

    def labels(host: Column) -> Column:
        return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
            F.array_remove(F.split(host, r"\."), "")
        )

    return let(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), labels)


def _path_segments(url: Column) -> Column:
    """The segments of a path, with escapes decoded and ``.``, ``..`` and empty segments resolved."""

    def decoded(path: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
        )

    def follow(so_far: Column, segment: Column) -> Column:
        parent = F.slice(so_far, 1, F.greatest(F.size(so_far) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.array_append(so_far, segment)
        )

    def resolved(segments: Column) -> Column:
        followed = F.aggregate(segments, F.array().cast("array<string>"), follow)
        return F.when(F.array_contains(segments, ".."), followed).otherwise(segments)

    segments = F.split(let(F.regexp_extract(url, _URL_PATTERN, 2), decoded), "/")
    return let(F.filter(segments, lambda segment: ~segment.isin("", ".")), resolved)


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Each listing with its ``valid_from`` and its exclusive ``valid_to``, which is null while it holds.

    A listing ends when it expires or at the next entry for its list and pattern. Of entries with the same date,
    a listing beats a removal and the latest expiry counts. An entry without a host, a date, a known effect or
    ``listed`` is ignored. Histories are ordered month by month, so no task holds all of a busy pattern's.
    """
    written = F.col("pattern")
    labels = F.col("labels")
    segments = F.col("segments")
    parsed = entries.select(*_LISTING_KEY, "dated", "listed", "expires").dropna(
        subset=["dated", "listed"]
    )
    parsed = parsed.withColumns(
        {"labels": _host_labels(written), "segments": _path_segments(written)}
    )
    changes = materialize(
        parsed.filter(F.col("effect").isin(BLOCK, ALLOW) & (F.size(labels) > 0))
        .withColumn("pattern", _build_url_pattern(labels, segments))
        .withColumns({"host_depth": F.size(labels), "path_depth": F.size(segments)})
        .groupBy(*_LISTING_KEY, "host_depth", "path_depth", "dated")
        .agg(
            F.max(
                F.struct(
                    "listed", F.col("expires").isNull().alias("lasting"), "expires"
                )
            ).alias("change")
        )
        .withColumn("chapter", F.struct(*_LISTING_KEY, _month("dated").alias("month")))
    )
    by_month = Window.partitionBy(
        *(f"chapter.{name}" for name in _LISTING_KEY)
    ).orderBy("chapter.month")
    sequels = changes.groupBy("chapter").agg(F.min("dated").alias("opened"))
    sequels = sequels.select(
        "chapter", F.lead("opened").over(by_month).alias("resumed")
    )
    following = F.coalesce(
        F.lead("dated").over(Window.partitionBy("chapter").orderBy("dated")), "resumed"
    )
    return (
        changes.join(sequels, "chapter")
        .withColumns(
            {
                "valid_from": F.col("dated"),
                "valid_to": F.least(following, "change.expires"),
            }
        )
        .filter("change.listed and (valid_to is null or valid_to > valid_from)")
        .select(*_LISTING_KEY, "host_depth", "path_depth", "valid_from", "valid_to")
    )


def _candidate_patterns(url: Column, host_depth: int, path_depth: int) -> Column:
    """Every pattern that would cover a URL, as deep as the deepest on any list."""

    def patterns(labels: Column, segments: Column) -> Column:
        def under(depth: Column) -> Column:
            lengths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(path_depth)))
            return F.transform(
                lengths,
                lambda n: _build_url_pattern(
                    F.slice(labels, -depth, depth), F.slice(segments, 1, n)
                ),
            )

        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(host_depth)))
        return F.when(F.size(labels) > 0, F.flatten(F.transform(depths, under)))

    return let(
        _host_labels(url),
        lambda labels: let(
            _path_segments(url), lambda segments: patterns(labels, segments)
        ),
    )


def _join_active_listings(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: for each ``capture``, every listing that covers its URL and holds at its time.

    It is an equality join on pattern and month, so a capture meets only that month's part of a history.
    """
    host_depth, path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    patterns = _candidate_patterns(
        F.col("capture.url"), host_depth or 1, path_depth or 0
    )
    fetched = F.col("capture.fetched_at")
    month = F.col("month")
    slot = F.struct("pattern", "month").alias("slot")
    probes = captures.filter(fetched.isNotNull()).select(
        "capture", F.explode(patterns).alias("pattern")
    )
    known = skew_safe_join(
        probes, intervals.select("pattern").distinct(), "pattern", "capture"
    )
    known = materialize(known.withColumn("month", _month("capture.fetched_at")))
    asked = materialize(known.select("pattern", "month").distinct())
    in_month = (_month("valid_from") <= month) & (
        month <= F.coalesce(_month("valid_to"), month)
    )
    slices = materialize(
        skew_safe_join(intervals, asked, "pattern", "valid_from")
        .filter(in_month)
        .select(slot, "*")
    )
    holds = (F.col("valid_from") <= fetched) & (
        F.col("valid_to").isNull() | (fetched < F.col("valid_to"))
    )
    return skew_safe_join(
        known.select("capture", slot), slices, "slot", "capture"
    ).filter(holds)


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` to each capture (``url``, ``fetched_at``), and the ``listing`` that decided, if any did.

    Among the listings that hold at the fetch time, the longest host wins, then the longest path, then an allow
    over a block, then the first list by name. Schemes, users, ports, queries and fragments don't matter, nor
    does the case of a host. A capture without a host or a time meets no listing and is not blocked. Repeated
    captures are each returned, with their other columns. Empty lists block nothing, and no captures give no rows.
    Only built-in functions are used.
    """
    rows = captures.select(
        F.struct("url", "fetched_at").alias("capture"), F.struct("*").alias("row")
    )
    active = _join_active_listings(rows, materialize(validity_intervals(entries)))
    listing = F.struct(
        "effect", "list_name", "pattern", "valid_from", "valid_to"
    ).alias("listing")
    deciding = F.min(F.struct(-F.col("host_depth"), -F.col("path_depth"), listing))[
        "listing"
    ]
    verdicts = materialize(active.groupBy("capture").agg(deciding.alias("listing")))
    judged = F.col("row").withField(
        "blocked", F.col("listing.effect").eqNullSafe(BLOCK)
    )
    judged = judged.withField("listing", F.col("listing"))
    return (
        rows.join(broadcast_if_small(verdicts), "capture", "left")
        .select(judged.alias("row"))
        .select("row.*")
    )
