import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from docklens.llm.linking import SLICE_BYTES
from docklens.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from docklens.session import BROADCAST_BYTES
from tests.llm.corpora import (
    edit_similarity,
    make_df,
    preserves_clashing_columns,
    prose,
    connected_components,
    with_clashing_columns,
    with_words_replaced,
)


def shingles(text):
    words = re.findall("[a-z]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def sketch_match_rate(left_text, right_text):
    left, right = (
        OrderMinHash(sketches=400)
        .sketch_batch(pa.array([left_text, right_text]))[2]
        .to_pylist()
    )
    return sum(a == b for a, b in zip(left, right)) / len(left)


def test_sketches_are_sensitive_to_shingle_order_and_repetition():
    first, second = prose(1, 300), prose(2, 300)
    assert sketch_match_rate(f"{first} {second}", f"{first}\n{second.upper()}") == 1
    assert sketch_match_rate(f"{first} {second}", f"{second} {first}") < 0.2
    assert sketch_match_rate(first, f"{first} {first}") < 0.15


@pytest.mark.parametrize("limits", [{}, {SLICE_BYTES: 8_000, BROADCAST_BYTES: 0}])
def test_clusters_match_brute_force(configure, limits):
    for limit, value in limits.items():
        configure(limit.key, str(value))
    rng, texts = random.Random(0), []
    for base_seed, num_copies in enumerate([40, 8, 4, 2, 1, 1]):
        original = prose(base_seed, 60) + " " + prose(99, 25)
        texts += [
            with_words_replaced(original, rng.sample(range(85), rng.randrange(6)), seed)
            for seed in range(num_copies)
        ]
    sequences = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = connected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if edit_similarity(sequences[a], sequences[b]) >= 0.8
        ],
    )
    cluster_sizes = Counter(expected.values())
    assert max(cluster_sizes.values()) > 20 and len(cluster_sizes) > 10
    assert sorted(
        map(tuple, find_duplicate_clusters(make_df(enumerate(texts))).collect())
    ) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_drop_near_duplicates_handles_edge_cases_and_threshold_boundary():
    long_text = prose(1, 60_000)
    at_threshold = prose(2, 54)
    below_threshold = prose(3, 53)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "..."),
            (5, "Two words"),
            (6, "two, WORDS!"),
            (7, "words two"),
        ],
        *[
            (8, long_text),
            (9, with_words_replaced(long_text, range(0, 60_000, 400))),
            (10, long_text[: len(long_text) // 2]),
        ],
        # Replacing two words changes 10 shingles: 10 of 50 just meets the similarity threshold, 10 of 49 does not.
        *[(11, at_threshold), (12, with_words_replaced(at_threshold, [10, 30]))],
        *[(13, below_threshold), (14, with_words_replaced(below_threshold, [10, 30]))],
        *[(15, prose(4, 30))] * 3,
        *[
            (None, prose(4, 30)),
            (None, prose(5, 30)),
            (16, prose(6, 30)),
            (16, prose(7, 30)),
        ],
    ]
    result_rows = drop_near_duplicates(with_clashing_columns(make_df(rows))).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        [1, 3, 4, 5, 7, 8, 10, 11, 13, 14, 15, None, 16, 16]
    )
    assert preserves_clashing_columns(result_rows)


def test_handles_empty_input():
    clusters_df = find_duplicate_clusters(make_df([]))
    assert (clusters_df.columns, clusters_df.collect()) == (
        ["doc_id", "class_id", "class_size", "kept"],
        [],
    )
