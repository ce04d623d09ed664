"""Tests for URL filtering. All hosts, lists and the username in one URL are fictitious."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import has_no_python_udfs, with_conflicting_columns
from tickloom.llm.url_filter import classify_captures, build_validity_intervals

HOSTS = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.example"]
PATHS = ["", "/news", "/news/1", "/newsletter"]


def make_timestamped_df(spark, rows, schema: str, *timestamp_cols: str):
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns({name: F.timestamp_micros(name) for name in timestamp_cols})


def make_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, dated_at long, expires_at long"
    return make_timestamped_df(spark, rows, schema, "dated_at", "expires_at")


def make_captures_df(spark, rows):
    return make_timestamped_df(spark, rows, "url string, fetched_at long", "fetched_at")


def replay_list_history(
    history: list[tuple], host: str, path: str, fetched_at: int
) -> tuple[str, int]:
    """Replay all lists up to the capture time and return the verdict and active match count."""
    state = {}
    for name, pattern, action, dated_at, expires_at in sorted(
        history, key=lambda e: (e[3], e[2], e[4] or 999)
    ):
        if dated_at <= fetched_at:
            state[name, pattern] = (
                action if fetched_at < (expires_at or 999) else "remove"
            )
    active = []
    for (_, pattern), action in state.items():
        domain, slash, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{path_prefix}/"
        )
        if is_match and action != "remove":
            active.append((domain.count("."), pattern.count("/"), action))
    return (f"{max(active)[2]}ed" if active else "unlisted"), len(active)


def test_verdicts_match_list_history_replay(spark, small_blocks):
    rng = random.Random(9)
    history = [
        (
            rng.choice(["spam", "malware"]),
            rng.choice(HOSTS) + rng.choice(PATHS),
            rng.choice(["block", "allow", "remove", "remove"]),
            rng.randrange(30),
            rng.choice([None, rng.randrange(1, 40)]),
        )
        for _ in range(200)
    ]
    captures = [
        (host, path, time) for host in HOSTS for path in PATHS for time in range(-1, 42)
    ]
    captures_df = make_captures_df(
        spark, [(f"https://{host}{path}", time) for host, path, time in captures]
    )
    classified_df = classify_captures(
        captures_df, make_entries_df(spark, history + history[:20])
    )

    expected = [
        (f"https://{h}{p}", time, *replay_list_history(history, h, p, time))
        for h, p, time in captures
    ]
    assert has_no_python_udfs(classified_df)
    assert len({row[2] for row in expected}) == 3
    assert_same_rows(
        classified_df.select("url", "fetched_at", "verdict", "n_active"), expected
    )


def test_entries_become_half_open_intervals(spark):
    history = [
        ("spam", "HTTP://A.example./x/", "block", 10, None),
        ("spam", "a.example/x", "allow", 20, 25),
        ("spam", "a.example/x", "block", 30, None),
        ("spam", "a.example/x", "remove", 30, None),
        (None, "a.example", "block", 40, None),
        ("spam", None, "block", 1, None),
        ("spam", "b.example", None, 1, None),
        ("spam", "b.example", "block", None, None),
    ]
    assert_same_rows(
        build_validity_intervals(make_entries_df(spark, history)),
        [
            ("spam", "a.example/x", "block", 10, 20),
            ("spam", "a.example/x", "allow", 20, 25),
            ("", "a.example", "block", 40, None),
        ],
    )


def test_classifies_all_edge_case_captures(spark):
    cases = [
        ("HTTPS://user@WWW.A.Example.:8080/p?q=b.example#f", 5, "blocked"),
        ("a.example", 5, "blocked"),
        ("a.example", 5, "blocked"),
        ("http://a.example" + "/deep" * 20_000, 5, "blocked"),
        ("http://a.example@b.example/a.example", 5, "unlisted"),
        ("http://[::1]:80/", 5, "unlisted"),
        ("http://a.example", None, "invalid"),
        ("http://a.example", 0, "blocked"),
        ("not a url", 5, "invalid"),
        ("http://", 5, "invalid"),
        ("", 5, "invalid"),
        (None, None, "invalid"),
    ]
    captures_df = make_captures_df(spark, [case[:2] for case in cases])
    captures_df = with_conflicting_columns(captures_df, "verdict", "at", "row", "entry")
    entries_df = with_conflicting_columns(
        make_entries_df(spark, [("spam", "a.example", "block", 0, None)]), "at", "url"
    )
    rows = (
        classify_captures(captures_df, entries_df)
        .withColumn("time", F.unix_micros("fetched_at"))
        .collect()
    )

    assert Counter((row.url, row.time, row.verdict) for row in rows) == Counter(cases)
    assert all(
        row.kept == (row.verdict == "unlisted") and row.at == "clash" for row in rows
    )


def test_url_normalisation_prevents_blocklist_bypass(spark):
    patterns = [
        "a.example/news",
        "a.example/caf%C3%A9",
        "a.example/c++",
        "a.example/x/../100%",
    ]
    expected_verdicts = {
        "http://%41.example/%6Eew%73/1": "blocked",
        "http://a.example/./sport/../news": "blocked",
        "http://a.example/../../sport/%2e%2E/news": "blocked",
        "http://a.example/news//../1": "blocked",
        "http://a.example/café": "blocked",
        "http://a.example/caf%c3%a9": "blocked",
        "http://a.example/%63+%2b": "blocked",
        "http://a.example/100%": "blocked",
        "http://a.example/100%25": "blocked",
        "http://a.example/news/..": "unlisted",
        "http://a.example/news%2F1": "unlisted",
        "http://a.example/%256Eews": "unlisted",
        "http://a.example/%zz/%": "unlisted",
        "http://a.example%2Fnews": "unlisted",
    }
    entries_df = make_entries_df(
        spark, [("spam", pattern, "block", 0, None) for pattern in patterns]
    )
    classified_df = classify_captures(
        make_captures_df(spark, [(url, 1) for url in expected_verdicts]), entries_df
    )

    assert dict(classified_df.select("url", "verdict").collect()) == expected_verdicts


def test_handles_empty_captures_or_entries(spark):
    [row] = classify_captures(
        make_captures_df(spark, [("a.example", 1)]), make_entries_df(spark, [])
    ).collect()
    entries_df = make_entries_df(spark, [("spam", "a.example", "block", 0, None)])

    assert row.verdict == "unlisted"
    assert classify_captures(make_captures_df(spark, []), entries_df).collect() == []
