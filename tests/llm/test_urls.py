"""Tests for point-in-time matching of captures against URL rules. All URLs are fictional."""

import random
from datetime import datetime, timedelta

import pyarrow as pa

from lapwise.llm.urls import ACTIONS, apply_url_rules, build_validity_intervals
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_as_pandas,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

TIME, TEXT = pa.timestamp("us"), pa.string()
CAPTURE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": TEXT, "fetched_at": TIME})
LIST_ENTRY_SCHEMA = pa.schema(
    {
        "list_name": TEXT,
        "pattern": TEXT,
        "action": TEXT,
        "effective_at": TIME,
        "expires_at": TIME,
    }
)


def _day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 1, 1) + timedelta(days=day_offset)
    )


def _make_entries_df(spark, rows):
    rows = [
        (*row[:3], _day_to_timestamp(row[3]), _day_to_timestamp(row[4])) for row in rows
    ]
    return table(spark, rows, LIST_ENTRY_SCHEMA)


def _make_captures_df(spark, captures):
    return table(
        spark,
        [(n, url, _day_to_timestamp(day)) for n, (url, day, *_) in enumerate(captures)],
        CAPTURE_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Bad.test", "block", 1, None),
        ("a", "https://bad.test/", " Remove", 5, None),
        ("a", "bad.test", "block", 7, 9),
        ("a", "bad.test", "block", 7, 8),
        ("a", "bad.test", "allow", 7, None),
        (None, "*.bad.test/x/", "allow", 2, None),
        (None, "*.bad.test/x/", "allow", 2, None),
        ("a", "never.test", "block", 3, 3),
        ("a", "undated.test", "block", None, None),
        ("a", "odd.test", "frown", 1, None),
        ("a", "odd.test", None, 1, None),
        ("a", None, "block", 1, None),
    ]
    day_exprs = [f"dayofyear({name}) - 1" for name in ("valid_from", "valid_to")]
    intervals_df = build_validity_intervals(_make_entries_df(spark, entries))
    assert collect_sorted_rows(
        intervals_df.selectExpr("list_name", "pattern", "action", *day_exprs)
    ) == [
        ("", "bad.test/x", "allow", 2, None),
        ("a", "bad.test", "block", 1, 5),
        ("a", "bad.test", "block", 7, 9),
    ]


def test_matches_urls_by_host_and_path_without_python_udfs(spark):
    entries = [
        ("a", "bad.test", "block", 1, 9),
        ("a", "bad.test/fine", "allow", 1, None),
        ("a", "[::1]", "block", 1, None),
    ]
    cases = [
        ("http://bad.test", 0, "unlisted"),
        ("http://bad.test", 1, "block"),
        ("http://bad.test", 1, "block"),
        ("http://bad.test", 9, "unlisted"),
        (" HTTPS://guest@WWW.Bad.Test.:8080/a?b=/fine#c", 2, "block"),
        ("bad.test:80//%66ine/./page", 2, "allow"),
        ("http://bad.test/fine/../other", 2, "block"),
        ("http://bad.test/finery/100%", 2, "block"),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 2, "block"),
        ("http://[::1]:80/", 2, "block"),
        ("http://notbad.test/bad.test", 2, "unlisted"),
        ("http://bad.test@good.test/", 2, "unlisted"),
        ("http://bad.test.good.test/", 2, "unlisted"),
        ("http://bad.test", None, "undated"),
        *[
            (url, 2, "invalid_url")
            for url in (None, "", "http://", "/fine", "not a url")
        ],
    ]
    conflicting_columns = ["host", "visit", "rule", "row", "else"]
    captures_df = with_conflicting_columns(
        _make_captures_df(spark, cases), "verdict", "pattern", *conflicting_columns
    )
    verdicts_df = apply_url_rules(captures_df, _make_entries_df(spark, entries))
    result = collect_as_pandas(verdicts_df).sort_values("page_id")
    assert list(result.verdict) == [verdict for *_, verdict in cases]
    assert_columns_preserved(result, *conflicting_columns)
    assert "Python" not in get_executed_plan(verdicts_df)


def _replay_list_entries(entries, url, day):
    """Replay all entries through `day` and return the expected (verdict, list name, pattern)."""
    host, _, path = url.partition("/")
    latest_entries, matching_rules = {}, []
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] is None, e[4])
    ):
        if entry[3] <= day:
            latest_entries[entry[:2]] = entry
    for list_name, pattern, action, _, expiry_day in latest_entries.values():
        rule_host, _, rule_path = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{rule_host}") and f"{path}/".startswith(
            rule_path and f"{rule_path}/"
        )
        if (
            matches_url
            and action != "remove"
            and (expiry_day is None or day < expiry_day)
        ):
            matching_rules.append(
                (
                    -len(rule_host),
                    -len(rule_path),
                    action != "block",
                    action,
                    list_name,
                    pattern,
                )
            )
    return min(matching_rules)[3:] if matching_rules else ("unlisted", None, None)


def test_verdicts_match_log_replay(spark):
    rng = random.Random(5)
    hosts = ["hot.test"] * 3 + ["a.hot.test", "b.a.hot.test", "cold.test"]

    def generate_url():
        return rng.choice(hosts) + rng.choice(["", "/x", "/x/y", "/xy"])

    entries = [
        (
            rng.choice("ab"),
            generate_url(),
            rng.choice(ACTIONS),
            day,
            rng.choice([None, day + 4]),
        )
        for day in rng.choices(range(30), k=120)
    ]
    captures = [(generate_url(), rng.randrange(-2, 36)) for _ in range(600)]
    verdicts_df = apply_url_rules(
        _make_captures_df(spark, captures), _make_entries_df(spark, entries)
    )
    expected = [
        (n, *_replay_list_entries(entries, *capture))
        for n, capture in enumerate(captures)
    ]
    assert {row[1] for row in expected} == {"allow", "block", "unlisted"}
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "verdict", "list_name", "pattern")
        == expected
    )


def test_empty_tables(spark):
    verdicts_df = apply_url_rules(
        _make_captures_df(spark, [("a.test", 1)]), _make_entries_df(spark, [])
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("unlisted",)]
    entries_df = _make_entries_df(spark, [("a", "a.test", "block", 0, None)])
    assert apply_url_rules(_make_captures_df(spark, []), entries_df).isEmpty()
