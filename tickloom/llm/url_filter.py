"""Filter captures against URL lists as of their fetch time, using built-in Spark expressions.

A list is a change log of timestamped *entries*, with these columns:

- ``list_name``; ``pattern``, a domain with an optional path, which matches all subdomains and
  subpaths; and ``dated_at``.
- ``action``: ``block`` or ``allow`` adds the pattern to the list, ``remove`` deletes it.
- ``expires_at``: when the entry expires, or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import null_to_empty
from tickloom.llm.expressions import empty_array, let, make_struct
from tickloom.operators.blocks import balanced_blocks
from tickloom.operators.scans import next_value, last_non_null, scan
from tickloom.session import materialize_as_parquet

# Matches scheme, user info, host, port and path; the query and fragment are ignored.
_URL_PATTERN = (
    r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/\\?#]*@)?"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s/\\?#:@]+)(?::\d*)?([/\\][^?#]*)?(?:[?#].*|\s*)$"
)
_MAX_TIMESTAMP = 2**63 - 1
_KEY_COLUMNS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, normalised ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    An entry is valid from its date (inclusive) until it expires or is superseded by the list's
    next entry for the pattern (exclusive); a null ``valid_to`` is open-ended. Ties on date are
    broken by action (``remove``, then ``block``, then ``allow``) and then by latest expiry.
    Entries without a host, a date or a known action are dropped, and those without a list name
    are treated as one list.
    """
    pattern = _lookup_key(
        _host_labels(F.col("pattern")), _path_segments(F.col("pattern"))
    )
    expiry = F.coalesce(_epoch_micros("expires_at"), F.lit(_MAX_TIMESTAMP))
    changes = materialize_as_parquet(
        entries.where(F.col("action").isin("block", "allow", "remove"))
        .where(
            F.col("dated_at").isNotNull() & (F.size(_host_labels(F.col("pattern"))) > 0)
        )
        .groupBy(
            null_to_empty("list_name").alias("list_name"),
            pattern.alias("pattern"),
            _epoch_micros("dated_at").alias("at"),
        )
        .agg(F.max(make_struct(action=F.col("action"), expiry=expiry)).alias("change"))
    )
    with_next = scan(
        balanced_blocks(changes, "at"), _KEY_COLUMNS, ["at"], next_at=next_value("at")
    )
    end = F.least("next_at", "change.expiry")
    return with_next.where(
        (F.col("change.action") != "remove") & (end > F.col("at"))
    ).select(
        *_KEY_COLUMNS,
        "change.action",
        F.timestamp_micros("at").alias("valid_from"),
        F.timestamp_micros(F.nullif(end, F.lit(_MAX_TIMESTAMP))).alias("valid_to"),
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the entries that were active at its ``fetched_at``.

    Adds ``verdict``, ``kept``, ``n_active`` and the deciding entry's ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to``, replacing any existing columns with those names. The
    ``n_active`` matching entries are ranked by longest host, then longest path, then ``block``
    over ``allow``, then list name descending. The verdict is ``blocked`` or ``allowed`` according
    to the top entry, ``unlisted`` if none matches, or ``invalid`` if the capture has no host or
    no timestamp. ``kept`` is true for allowed and unlisted captures. Host matching ignores case
    and port. Paths of any length match on whole segments, after percent-decoding and resolving
    dot segments. Each input row, including duplicates, produces exactly one output row, and
    either table may be empty.
    """
    intervals = materialize_as_parquet(build_validity_intervals(entries))
    is_valid = (F.size(_host_labels(F.col("url"))) > 0) & F.col(
        "fetched_at"
    ).isNotNull()
    rows = captures.select(
        F.unhex(F.sha2(null_to_empty("url"), 256)).alias("url_digest"),
        F.zeroifnull(_epoch_micros("fetched_at")).alias("at"),
        is_valid.alias("is_valid"),
        F.struct("*").alias("row"),
    )
    lookups = materialize_as_parquet(
        _build_pattern_lookups(rows.where("is_valid"), intervals)
    )
    decisions = materialize_as_parquet(
        _join_active_entries(lookups, intervals)
        .groupBy("url_digest", "at", F.lit(True).alias("is_valid"))
        .agg(F.count("*").alias("n_active"), F.max("entry").alias("entry"))
    )

    entry = F.col("entry")
    verdict = (
        F.when(~F.col("is_valid"), "invalid")
        .when(entry.isNull(), "unlisted")
        .when(entry.action == "block", "blocked")
        .otherwise("allowed")
    )
    new_columns = {
        "verdict": verdict,
        "kept": verdict.isin("allowed", "unlisted"),
        "n_active": F.zeroifnull("n_active"),
        **{name: entry[name] for name in (*_KEY_COLUMNS, "valid_from", "valid_to")},
    }
    passthrough = (
        F.col("row")[c].alias(c)
        for c in captures.columns
        if c.lower() not in new_columns
    )
    joined = rows.join(decisions, ["url_digest", "at", "is_valid"], "left")
    return joined.select(
        *passthrough, *(value.alias(name) for name, value in new_columns.items())
    )


def _build_pattern_lookups(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each distinct capture with the listed patterns that match it, regardless of time.

    Each URL is exploded into its host suffixes and path prefixes, up to the maximum pattern
    depth, so matching is an equi-join no matter how many patterns a host has.
    """
    depths = intervals.agg(*map(F.max, _pattern_depths(F.col("pattern")))).first()
    max_labels, max_segments = (F.lit(depth or 1) for depth in depths)
    labels = F.col("labels")
    segments = F.col("segments")

    def build_keys(num_labels: Column) -> Column:
        lengths = F.sequence(F.lit(0), F.least(F.size(segments), max_segments))
        host = F.slice(labels, -num_labels, num_labels)
        return F.transform(
            lengths, lambda length: _lookup_key(host, F.slice(segments, 1, length))
        )

    patterns = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), max_labels)), build_keys
    )
    url = F.col("url")
    return (
        captures.select("url_digest", "at", "row.url")
        .distinct()
        .withColumns({"labels": _host_labels(url), "segments": _path_segments(url)})
        .select("url_digest", "at", F.explode(F.flatten(patterns)).alias("pattern"))
        .join(intervals.select(*_KEY_COLUMNS).distinct(), "pattern")
    )


def _join_active_entries(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each lookup to the ``entry`` active at its time, dropping unmatched lookups.

    Intervals and lookups are unioned into one timeline per list and pattern. It is split into
    equal-sized blocks, even within a single timestamp, so neither a hot host nor a long history
    causes task skew. ``entry`` structs sort by precedence.
    """
    labels, segments = _pattern_depths(F.col("pattern"))
    entry = F.struct(
        labels, segments, "action", *_KEY_COLUMNS, "valid_from", "valid_to"
    )
    starts = intervals.select(
        *_KEY_COLUMNS,
        _epoch_micros("valid_from").alias("at"),
        F.lit(-1).alias("tie"),
        entry.alias("entry"),
    )
    salted = lookups.withColumn("tie", F.pmod(F.hash("url_digest"), F.lit(2**30)))
    timeline = balanced_blocks(
        starts.unionByName(salted, allowMissingColumns=True), "at", "tie"
    )
    joined = scan(timeline, _KEY_COLUMNS, ["at", "tie"], started=last_non_null("entry"))
    end = F.coalesce(_epoch_micros("started.valid_to"), F.lit(_MAX_TIMESTAMP))
    is_match = (
        F.col("url_digest").isNotNull()
        & F.col("started").isNotNull()
        & (F.col("at") < end)
    )
    return joined.where(is_match).select(
        "url_digest", "at", F.col("started").alias("entry")
    )


def _epoch_micros(column_name: str) -> Column:
    return F.unix_micros(F.col(column_name).cast("timestamp"))


def _host_labels(url: Column) -> Column:
    """Split the host into lowercase labels, or return an empty array if there is no host."""
    host = let(
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1),
        _normalise_percent_encoding,
    )
    return F.array_remove(F.split(F.lower(host), r"\."), "")


def _path_segments(url: Column) -> Column:
    """Split the path into normalised segments, resolving ``.`` and ``..`` as a server would."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    def resolve(segments: Column) -> Column:
        resolved = F.aggregate(segments, empty_array("string"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    raw_segments = F.split(
        F.rtrim(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)), r"[/\\]"
    )
    return F.array_remove(
        let(
            F.array_remove(F.transform(raw_segments, _normalise_percent_encoding), "."),
            resolve,
        ),
        "",
    )


def _normalise_percent_encoding(part: Column) -> Column:
    """Convert a URL component to a canonical form in which only ``%`` and ``/`` are escaped.

    A component with a malformed escape is treated as literal text.
    """
    decoded = F.coalesce(
        F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part
    )
    escaped = F.replace(
        F.replace(decoded, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")
    )
    return F.when(part.contains("%"), escaped).otherwise(part)


def _lookup_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Count the host labels and path segments in a normalised pattern."""
    num_labels = F.size(F.split(F.substring_index(pattern, "/", 1), r"\."))
    return num_labels.alias("labels"), (F.size(F.split(pattern, "/")) - 1).alias(
        "segments"
    )
