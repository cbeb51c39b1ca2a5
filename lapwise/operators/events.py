"""Resolve races by round number, location or event name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.functions.text import is_digits, normalized
from lapwise.keys import CHAMPIONSHIP_KEY, SESSION_KEY
from lapwise.sources.inputs import RaceData

MAX_EDIT_DISTANCE = 2

_RACE_NAME_PATTERN = re.compile(r"(-?[0-9]+)/([0-9]+)/(.*)", re.DOTALL)


class UnresolvedRaceError(ValueError):
    """Raised when a race name is malformed, unknown or ambiguous."""


def _build_event_aliases(calendar: DataFrame) -> DataFrame:
    """Return one row per race and distinct, non-empty normalized alias."""
    aliases = F.array_distinct(F.transform("aliases", normalized))
    return calendar.select(
        *CHAMPIONSHIP_KEY, "race_id", "round_no", F.explode(aliases).alias("name")
    ).where(F.col("name") != "")


def resolve_event(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_matches``, plus ``race_id`` and ``round_no`` for unique matches."""
    rounds = calendar.select(
        *CHAMPIONSHIP_KEY,
        "race_id",
        "round_no",
        F.col("round_no").cast("string").alias("name"),
    ).where(F.col("round_no") >= 0)
    join_key = [*CHAMPIONSHIP_KEY, "name"]
    is_unique = F.count("*") == 1
    matches = (
        _build_event_aliases(calendar)
        .where(~is_digits(F.col("name")))
        .unionByName(rounds)
        .groupBy(*join_key)
        .agg(
            F.when(is_unique, "resolved").otherwise("ambiguous").alias("status"),
            F.count("*").alias("n_matches"),
            F.when(is_unique, F.min("race_id")).alias("race_id"),
            F.when(is_unique, F.min("round_no")).alias("round_no"),
        )
    )
    text = normalized("event_text")
    name = F.when(is_digits(text), F.regexp_replace(text, r"\A0+(?=.)", "")).otherwise(
        text
    )
    return (
        lookup(requests.withColumn("name", name), matches, join_key)
        .fillna({"status": "unknown", "n_matches": 0})
        .select(*requests.columns, "status", "n_matches", "race_id", "round_no")
    )


def parse_race_request(
    spark: SparkSession, name: str, session_type: str = "R"
) -> DataFrame:
    """The request for a race named as ``series/season/event``, such as ``3/2024/Monaco``."""
    if not (match := _RACE_NAME_PATTERN.fullmatch(name)):
        raise UnresolvedRaceError(
            f"Name a race as series/season/event, not as {name!r}"
        )
    return spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(match[1]).cast("long").alias("series_id"),
        F.lit(match[2]).cast("int").alias("season"),
        F.lit(match[3]).alias("event_text"),
        F.lit(session_type).alias("session_type"),
    )


def resolve_race_id(data: RaceData, race: str | int) -> int:
    """The id of a race given by id or as ``series/season/event``; the event is a name or round."""
    if re.fullmatch(r"-?[0-9]+", str(race)):
        return int(race)
    result = resolve_event(parse_race_request(data.spark, race), data.calendar).first()
    if result.status != "resolved":
        raise UnresolvedRaceError(
            f"{race!r} is {result.status}: it fits {result.n_matches} races"
        )
    return result.race_id


def resolve_race_filter(data: RaceData, race: str | int | None) -> DataFrame | None:
    """Convert a job's ``race_id`` argument to a one-row DataFrame. None means all races."""
    if race is None:
        return None
    return data.spark.range(1).select(
        F.lit(resolve_race_id(data, race)).cast("long").alias("race_id")
    )


def filter_requested_laps(laps: DataFrame, resolved_requests: DataFrame) -> DataFrame:
    """Filter laps to the sessions referenced by at least one resolved request."""
    return lookup(
        laps,
        resolved_requests.select(*SESSION_KEY).dropna().distinct(),
        SESSION_KEY,
        "left_semi",
    )


def match_misspelled_events(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fuzzy-match names with no exact match to the closest alias within two edits, if any."""
    join_key = [*CHAMPIONSHIP_KEY, "name"]
    aliases = (
        _build_event_aliases(calendar)
        .groupBy(*join_key)
        .agg(F.min(F.struct("round_no", "race_id")).alias("race"))
    )
    names = requests.select(
        "request_id", *CHAMPIONSHIP_KEY, normalized("event_text").alias("name")
    ).where((F.col("name") != "") & ~is_digits(F.col("name")))
    candidates = _find_candidate_aliases(
        names.select(*join_key).distinct(),
        aliases.withColumnRenamed("name", "matched_alias"),
    )
    sort_key = F.struct(
        "edit_distance", "race.round_no", "matched_alias", "race.race_id"
    )
    best_matches = (
        candidates.withColumn(
            "edit_distance", F.levenshtein("name", "matched_alias", MAX_EDIT_DISTANCE)
        )
        .where(F.col("edit_distance") >= 0)
        .groupBy(*join_key)
        .agg(F.min(sort_key).alias("best"))
    )
    return (
        lookup(names, best_matches, join_key)
        .select(
            "request_id", "best.race_id", "best.matched_alias", "best.edit_distance"
        )
        .where(~F.col("edit_distance").eqNullSafe(0))
    )


def _find_candidate_aliases(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return name-alias pairs in the same championship that may be within ``MAX_EDIT_DISTANCE``.

    Each alias is split into ``MAX_EDIT_DISTANCE + 1`` segments, so any matching name contains at
    least one segment unchanged, near its original offset. Joining on segments finds every match
    without comparing all names with all aliases (Li et al., "Pass-Join", VLDB 2012).
    """
    n_segments = MAX_EDIT_DISTANCE + 1
    offsets = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    probes = [
        [length_diff, segment_index, shift]
        for length_diff in offsets
        for segment_index in range(n_segments)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment_index
    ]

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        start, end = (
            F.floor(F.col("length") * (F.col("piece") + n) / n_segments) for n in (0, 1)
        )
        return F.substring(
            text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    alias_segments = aliases.select(
        "*",
        F.length("matched_alias").alias("length"),
        F.explode(F.lit(list(range(n_segments)))).alias("piece"),
    ).withColumn("fragment", extract_segment("matched_alias", 0))
    probe = F.col("probe")
    name_segments = (
        names.withColumn("probe", F.explode(F.lit(probes)))
        .withColumns({"length": F.length("name") - probe[0], "piece": probe[1]})
        .withColumn("fragment", extract_segment("name", probe[2]))
    )
    return name_segments.join(
        alias_segments, [*CHAMPIONSHIP_KEY, "length", "piece", "fragment"]
    )
