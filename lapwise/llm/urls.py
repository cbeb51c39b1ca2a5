"""Classify web captures using the blocklists and allowlists in effect at fetch time.

Each list is a changelog with columns ``list_name``, ``pattern``, ``action`` (``block``, ``allow``
or ``remove``), ``effective_at`` and a nullable ``expires_at``. A pattern is a host with an optional
path, and also matches subdomains and subpaths.

Only built-in DataFrame functions are used. Patterns are matched with an equi-join and timestamps
with an as-of join, so neither a large list nor heavy skew (such as one host with a third of the
captures) overloads a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.ordered import asof_join, with_preceding_values
from lapwise.distributed.workspace import materialize, materialize_with_metrics
from lapwise.llm.batches import pack_row_struct

# Ordered by increasing strictness. The strictest wins for the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
_LISTING_KEY = ["list_name", "pattern"]
_RULE_COLUMNS = [*_LISTING_KEY, "valid_from", "valid_to"]
# Optional scheme and user, then the host, an optional port and the path.
_URL_REGEX = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-f:.]++\]|[^\s/?#:\[\]]++)(?::\d*+)?(/[^?#]*+|(?=[?#]|\s*+$))"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``(list_name, pattern, action, valid_from, valid_to)`` intervals.

    An entry is valid from ``effective_at`` until it expires or is superseded by the next entry for
    the same list and pattern. ``valid_to`` is exclusive, and null means open-ended.

    Patterns are normalized like URLs. Entries without ``effective_at``, a host or a known action
    are dropped, a null list name becomes an empty string, and duplicates are removed. Ties on
    ``effective_at`` are broken by the strictest action, then the latest expiry.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    strictness = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    strictest_entry = F.max(
        F.struct("strictness", F.col("expires_at").isNull(), "expires_at")
    )
    changes = (
        entries.select(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            _format_pattern(host, path).alias("pattern"),
            F.size(host).alias("n_labels"),
            strictness.cast("int").alias("strictness"),
            "effective_at",
            "expires_at",
        )
        .where("n_labels > 0 and strictness > 0 and effective_at is not null")
        .groupBy(*_LISTING_KEY, "effective_at")
        .agg(strictest_entry.alias("entry"))
        .select(*_LISTING_KEY, "effective_at", "entry.strictness", "entry.expires_at")
    )
    return (
        with_preceding_values(
            changes, _LISTING_KEY, [F.desc("effective_at")], "effective_at", "next"
        )
        .select(
            *_LISTING_KEY,
            F.element_at(F.lit(list(ACTIONS)), F.col("strictness")).alias("action"),
            F.col("effective_at").alias("valid_from"),
            F.least("expires_at", F.get("next", 0)).alias("valid_to"),
        )
        .where("action != 'remove' and (valid_to is null or valid_to > valid_from)")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each capture based on its ``url`` and ``fetched_at``.

    If a matching rule was in effect, the verdict is ``block`` or ``allow``, and ``list_name``,
    ``pattern``, ``valid_from`` and ``valid_to`` identify the rule. Precedence is longest host,
    then longest path, then block over allow, then list name. Otherwise the verdict is
    ``invalid_url`` (null or missing a host), ``undated`` or ``unlisted``.

    Matching ignores case, scheme, user, port, query and fragment, and normalizes percent-encoding
    and dot segments. Returns one row per input row.
    """
    pattern_parts = F.split("pattern", "/")
    depths = {
        "n_labels": F.size(F.split(pattern_parts[0], r"\.")),
        "n_segments": F.size(pattern_parts) - 1,
    }
    intervals, max_depths = materialize_with_metrics(
        build_validity_intervals(entries).withColumns(depths),
        n_labels=F.zeroifnull(F.max("n_labels")),
        n_segments=F.zeroifnull(F.max("n_segments")),
    )
    host, path = _parse_host_and_path(F.col("url"))
    capture_key = F.struct("url", "fetched_at").alias("visit")
    candidates = (
        captures.where(F.col("fetched_at").isNotNull())
        .select(capture_key, "fetched_at", host.alias("host"), path.alias("path"))
        .select(
            "visit",
            "fetched_at",
            F.explode(_covering_patterns(**max_depths)).alias("pattern"),
        )
    )
    listing_keys = intervals.select(*_LISTING_KEY).distinct()
    pattern_matches = materialize(
        lookup(candidates, listing_keys, ["pattern"], "inner")
    )
    asof_matches = asof_join(
        pattern_matches,
        intervals,
        _LISTING_KEY,
        "fetched_at",
        ["valid_from"],
        "last",
        inclusive=True,
    )
    precedence = [-F.col("n_labels"), -F.col("n_segments"), F.col("action") != "block"]
    effective_rules = (
        asof_matches.select("visit", "fetched_at", *_LISTING_KEY, F.inline("last"))
        .where(F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
        .groupBy("visit")
        .agg(F.min(F.struct(*precedence, *_RULE_COLUMNS, "action")).alias("rule"))
    )
    fallback = (
        F.when(F.size(host) == 0, "invalid_url")
        .when(F.col("fetched_at").isNull(), "undated")
        .otherwise("unlisted")
    )
    packed = captures.select(
        capture_key,
        fallback.alias("else"),
        pack_row_struct(captures, ["verdict", *_RULE_COLUMNS]),
    )
    return lookup(packed, effective_rules, ["visit"]).select(
        "row.*",
        F.coalesce("rule.action", "else").alias("verdict"),
        *[f"rule.{name}" for name in _RULE_COLUMNS],
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into host labels and path segments. Both are empty if there is no host."""
    normalized_url = F.translate(F.lower(F.coalesce(url, F.lit(""))), "\\", "/")
    host, path = (
        F.trim(F.regexp_extract(normalized_url, _URL_REGEX, group)) for group in (1, 2)
    )
    labels = F.filter(F.split(host, r"\."), lambda label: ~label.isin("", "*"))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2b")))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), acc)
            .when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.lower(F.coalesce(decoded, path)), "/")
    filtered = F.filter(segments, lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return labels, F.when(F.array_contains(segments, ".."), resolved).otherwise(
        filtered
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(n_labels: int, n_segments: int) -> Column:
    """Generate a pattern for every ``host`` suffix and ``path`` prefix, up to the given depths."""

    def depth_range(array_col: str, max_depth: int) -> Column:
        return F.sequence(F.lit(0), F.least(F.size(array_col), F.lit(max_depth)))

    def build_host_patterns(suffix_length: Column) -> Column:
        host = F.slice("host", -suffix_length, suffix_length)
        depths = depth_range("path", n_segments)
        return F.transform(
            depths, lambda depth: _format_pattern(host, F.slice("path", 1, depth))
        )

    return F.flatten(
        F.transform(
            F.array_remove(depth_range("host", n_labels), 0), build_host_patterns
        )
    )
