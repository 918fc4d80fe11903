import random
from datetime import datetime, timedelta

import pytest

from docklens.llm.url_lists import ACTIONS, screen_captures, build_validity_intervals
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpora import make_df, preserves_clashing_columns, with_clashing_columns

# All hosts and URL list entries in this module are synthetic.


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def make_url_list_df(*rows):
    records = [
        (pattern, action, "spam", day(start), day(end))
        for pattern, action, start, end in rows
    ]
    return make_df(
        records,
        "pattern string, action string, category string, listed_at timestamp_ntz, expires_at timestamp_ntz",
    )


def make_captures_df(*rows):
    records = [
        (page_id, url, day(fetch_day)) for page_id, (url, fetch_day) in enumerate(rows)
    ]
    return make_df(records, "page_id int, url string, fetched_at timestamp_ntz")


def test_builds_validity_intervals_from_entries():
    url_list_df = make_url_list_df(
        *[("*.A.test", "block", 1, None)] * 2,
        ("a.test/", "allow", 1, None),
        ("a.test", "remove", 5, None),
        ("a.test", "block", 7, 9),
        ("a.test", "Block", 12, None),
        ("https://b.test/Shop/", "allow", None, 3),
        *[
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("c.test", None, 1, None),
            ("c.test", "block", 4, 4),
        ],
    )
    assert sorted(
        (row.pattern, row.action, row.valid_from, row.valid_to)
        for row in build_validity_intervals(url_list_df).collect()
    ) == [
        ("a.test", "block", day(1), day(5)),
        ("a.test", "block", day(7), day(9)),
        ("a.test", "block", day(12), None),
        ("b.test/shop", "allow", datetime.min, day(3)),
    ]


def test_screen_captures_handles_url_and_timestamp_edge_cases():
    url_list_df = make_url_list_df(
        ("a.test", "block", 2, 8),
        ("a.test/ok", "allow", 4, 6),
        ("b.test", "block", 2, None),
        ("0.1", "block", 0, None),
    )
    cases = [
        ("http://a.test/", 1, "unlisted"),
        ("http://a.test/", 2, "blocked"),
        ("http://a.test/", 2, "blocked"),
        ("http://a.test/", 8, "unlisted"),
        ("HTTPS://me:x@WWW.A.test.:8080?next=/ok", 5, "blocked"),
        ("http://nota.test/", 5, "unlisted"),
        ("http://a.test@c.test/a.test", 5, "unlisted"),
        ("http://www.a.test/ok/page#top", 5, "allowed"),
        ("http://a.test/okay", 5, "blocked"),
        ("a.test/ok", 6, "blocked"),
        ("http://a.test/ok" + "/x" * 100_000, 5, "allowed"),
        ("http://10.0.0.1/", 5, "unlisted"),
        ("http://a.test/", None, "unlisted"),
        ("http://b.test/", None, "blocked"),
        *[
            (url, 5, "malformed")
            for url in (None, "", "not a url", "mailto:me@a.test", "http:///x")
        ],
    ]
    rows = sorted(
        screen_captures(
            with_clashing_columns(make_captures_df(*(case[:2] for case in cases))),
            url_list_df,
        ).collect()
    )
    assert [row.verdict for row in rows] == [case[2] for case in cases]
    assert [row.kept for row in rows] == [
        case[2] in ("allowed", "unlisted") for case in cases
    ]
    assert preserves_clashing_columns(rows)


@pytest.mark.parametrize("limits", [{}, {ROWS_PER_TASK: 20, BROADCAST_BYTES: 0}])
def test_verdicts_match_brute_force_point_in_time_lookup(configure, many_tasks, limits):
    for limit, value in limits.items():
        configure(limit.key, str(value))
    rng = random.Random(0)
    most_specific_first = ["x.a.test/p/q", "x.a.test", "a.test/p", "a.test", "test"]
    patterns = rng.choices(most_specific_first, [1, 1, 1, 8, 1], k=70)
    entries = [
        (
            pattern,
            rng.choice(ACTIONS),
            start := rng.randrange(60),
            start + rng.randrange(9),
        )
        for pattern in patterns
    ]
    captures = [
        (
            rng.choice(["x.a.test/p/q", "x.a.test/p", "a.test/p/q", "a.test/r"]),
            rng.randrange(64),
        )
        for _ in range(300)
    ]

    def get_expected_verdict(url, as_of):
        host, _, path = url.partition("/")
        for pattern in most_specific_first:
            suffix, _, prefix = pattern.partition("/")
            history = [
                (start, ACTIONS.index(action), end)
                for name, action, start, end in entries
                if name == pattern
            ]
            prior = [entry for entry in history if entry[0] <= as_of]
            if (
                host.endswith(suffix)
                and path.startswith(prefix)
                and prior
                and max(prior)[1]
                and as_of < max(prior)[2]
            ):
                return ACTIONS[max(prior)[1]] + "ed", pattern
        return "unlisted", None

    rows = sorted(
        screen_captures(
            make_captures_df(*captures), make_url_list_df(*entries)
        ).collect()
    )
    assert [(row.verdict, row.pattern) for row in rows] == [
        get_expected_verdict(*capture) for capture in captures
    ]


def test_handles_empty_inputs():
    assert (
        screen_captures(
            make_captures_df(), make_url_list_df(("a.test", "block", 1, None))
        ).collect()
        == []
    )
    assert (
        screen_captures(make_captures_df(("http://a.test", 1)), make_url_list_df())
        .first()
        .verdict
        == "unlisted"
    )
