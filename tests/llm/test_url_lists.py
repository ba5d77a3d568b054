"""Test point-in-time URL list matching against a per-capture replay. All URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from rxscreen.cli import main
from rxscreen.llm import jobs
from rxscreen.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from rxscreen.runtime import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import passes_clashes_through, records, add_conflicting_columns


def at(seconds):
    return (
        None
        if seconds is None
        else datetime.fromtimestamp(0, UTC) + timedelta(seconds=seconds)
    )


def make_entries_df(spark, entries):
    schema = "list_name string, pattern string, action string, effective_at timestamp"
    return create_local_df(
        spark, [(*entry[:3], at(entry[3])) for entry in entries], schema
    )


def make_intervals_df(spark, entries):
    return build_validity_intervals(make_entries_df(spark, entries))


def make_captures_df(spark, captures):
    rows = [
        (doc_id, url, at(fetched_at))
        for doc_id, (url, fetched_at) in enumerate(captures)
    ]
    return create_local_df(spark, rows, "doc_id long, url string, fetched_at timestamp")


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "A.example.", "Block ", 10),
        ("spam", "https://a.example/", "block", 10),
        ("spam", "a.example", "allow", 10),
        ("spam", "a.example", "remove", 20),
        ("spam", "a.example", "allow", 90_000),
        (None, "a.example//x/", "block", -5),
        ("spam", "a.example", "other", 15),
        ("spam", "a.example", None, 15),
        ("spam", "a.example", "block", None),
        ("spam", None, "block", 1),
        ("spam", "", "block", 1),
    ]
    expected = [
        ("spam", "a.example", "block", at(10), at(20)),
        ("spam", "a.example", "allow", at(90_000), None),
        ("", "a.example/x", "block", at(-5), None),
    ]
    assert_rows_equal(make_intervals_df(spark, entries), expected)


def test_interval_boundaries_pattern_specificity_and_edge_case_captures(spark):
    entries = [
        ("spam", "a.example", "block", 10),
        ("spam", "a.example", "remove", 20),
        ("vetted", "a.example/ok", "allow", 0),
        ("spam", "b.example", "block", 50),
    ]
    cases = [
        ("http://a.example/", 9.999999, False),
        ("http://a.example/", 10, True),
        ("http://a.example/", 10, True),
        ("http://a.example/", 19.999999, True),
        ("http://a.example/", 20, False),
        (" HTTPS://guest@WWW.A.example.:8080/x?next=/ok#top", 15, True),
        ("a.example/ok/page", 15, False),
        ("//a.example/okay", 15, True),
        ("http://nota.example/a.example", 15, False),
        ("http://a.example@c.example/", 15, False),
        (f"http://{'x.' * 20_000}a.example{'/y' * 20_000}", 15, True),
        ("http://a.example/", None, False),
        ("http://b.example/", None, True),
        (None, 15, False),
        ("", 15, False),
    ]
    captures = add_conflicting_columns(
        make_captures_df(spark, [c[:2] for c in cases]), "pattern", "_instant", "at"
    )
    rows = records(apply_url_lists(captures, make_intervals_df(spark, entries)))
    assert [row["blocked"] for row in rows] == [case[2] for case in cases]
    assert (rows[6]["pattern"], rows[6]["listed_since"]) == ("a.example/ok", at(0))
    assert all(
        passes_clashes_through(row) and row["_instant"] == "mine" for row in rows
    )


def test_skewed_host_with_long_history_matches_replay(spark, as_if_large):
    rng = random.Random(0)
    patterns = ["a.example", "a.example/x", "w.a.example"]

    def random_timestamp():
        return rng.choice((-1, 1)) * int(10 ** rng.uniform(0, 9))

    entries = [
        (*map(rng.choice, ("pq", patterns, ACTIONS)), random_timestamp())
        for _ in range(600)
    ]
    entries.sort(key=lambda entry: (entry[3], ACTIONS.index(entry[2])))
    captures = [
        (f"http://{rng.choice(patterns)}/x", random_timestamp()) for _ in range(3000)
    ]

    def replay(url, fetched_at):
        history = [entry for entry in entries if entry[3] <= fetched_at]
        state = {
            (name, pattern): action
            for name, pattern, action, _ in history
            if pattern in url
        }
        active = [
            (patterns.index(p), a, n, p) for (n, p), a in state.items() if a != "remove"
        ]
        return max(active, default=[None] * 4)[1:]

    rows = records(
        apply_url_lists(
            make_captures_df(spark, captures), make_intervals_df(spark, entries)
        )
    )
    actual = [(row["action"], row["list_name"], row["pattern"]) for row in rows]
    assert actual == [tuple(replay(*capture)) for capture in captures]


def test_job_runs_from_cli(spark, tmp_path):
    captures = make_captures_df(spark, [("a.example", 1), ("a.example", 9)])
    captures.write.parquet(f"{tmp_path}/captures.parquet")
    entries = make_entries_df(spark, [("spam", "a.example", "block", 5)])
    entries.write.parquet(f"{tmp_path}/url_entries.parquet")
    main(
        ["listed_captures", f"--data-dir={tmp_path}", f"--result-dir={tmp_path}/out"],
        [jobs],
    )
    assert [r["blocked"] for r in records(spark.read.parquet(f"{tmp_path}/out"))] == [
        False,
        True,
    ]


def test_empty_tables(spark):
    [row] = records(
        apply_url_lists(
            make_captures_df(spark, [("a.example", 1)]), make_intervals_df(spark, [])
        )
    )
    assert (row["blocked"], row["action"]) == (False, None)
    intervals = make_intervals_df(spark, [("spam", "a.example", "block", 0)])
    assert records(apply_url_lists(make_captures_df(spark, []), intervals)) == []
