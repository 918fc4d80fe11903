import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from docklens.llm import line_dedup
from docklens.llm.frames import store
from docklens.llm.line_dedup import (
    _fingerprint_batch,
    dedup_lines,
    drop_duplicate_lines,
)
from docklens.llm.linking import SLICE_BYTES
from docklens.session import BROADCAST_BYTES
from tests.llm.corpora import (
    edit_similarity,
    make_df,
    preserves_clashing_columns,
    random_words,
    prose,
    connected_components,
    with_clashing_columns,
    with_words_replaced,
)


def fingerprint_blocks(lines):
    fields = _fingerprint_batch(pa.array(lines))[0].flatten().flatten()
    return np.column_stack(fields[3:]).view(np.uint32)


def fingerprints_match(left, right):
    return (left == right).any(axis=-1) & (
        np.bitwise_count(left ^ right)[..., :4].sum(axis=-1) <= 32
    )


@pytest.mark.parametrize(
    ("words", "least_recall"),
    [(4, 0.85), (5, 0.85), (6, 0.85), (8, 0.85), (12, 0.9), (30, 0.97), (600, 0.99)],
)
def test_fingerprints_match_single_word_edits_but_not_unrelated_lines(
    words, least_recall
):
    lines = [prose(seed, words) for seed in range(300)]
    originals = fingerprint_blocks(lines)
    edited = fingerprint_blocks(
        [
            with_words_replaced(line, [seed % words], seed)
            for seed, line in enumerate(lines)
        ]
    )
    assert fingerprints_match(originals, edited).mean() >= least_recall
    assert not fingerprints_match(originals[1:], originals[:-1]).any()


@pytest.mark.parametrize("words", [20, 40, 80, 200])
def test_fingerprint_recall_with_every_tenth_word_replaced(words):
    lines = [prose(seed, words) for seed in range(300)]
    edited = [
        with_words_replaced(line, range(3, words, 10), seed)
        for seed, line in enumerate(lines)
    ]
    assert (
        fingerprints_match(fingerprint_blocks(lines), fingerprint_blocks(edited)).mean()
        >= 0.8
    )


@pytest.mark.parametrize("limits", [{}, {SLICE_BYTES: 5_000, BROADCAST_BYTES: 0}])
def test_deduplication_matches_brute_force(configure, limits):
    for limit, value in limits.items():
        configure(limit.key, str(value))
    rng, lines = random.Random(0), []
    for base_seed, num_copies in enumerate([50, 10, 6, 3, 2, 1]):
        original = " ".join(random_words(base_seed, 16))
        lines += [
            with_words_replaced(original, rng.sample(range(16), rng.randrange(4)), seed)
            for seed in range(num_copies)
        ]
    rng.shuffle(lines)
    pairs = itertools.combinations(range(len(lines)), 2)
    components = connected_components(
        range(len(lines)),
        [(a, b) for a, b in pairs if edit_similarity(lines[a], lines[b]) >= 0.8],
    )
    assert 6 < len(set(components.values())) < len(set(lines)) - 20

    documents = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    assert {
        row.doc_id: row.removed_lines
        for row in dedup_lines(make_df(documents)).collect()
    } == {
        start: [
            offset
            for offset in range(4)
            if components[start + offset] != start + offset
        ]
        for start, _ in documents
    }


@pytest.mark.parametrize("slice_bytes", [SLICE_BYTES.default, 1_000])
def test_deduplicates_similar_lines_without_matching_fingerprints(
    configure, slice_bytes
):
    configure(SLICE_BYTES.key, str(slice_bytes))
    lines = [
        " ".join(random_words(seed, num_words))
        for seed, num_words in enumerate([2, 3, 4, 12, 20, 200] * 3)
    ]
    # Simulate typos by replacing or deleting every fifth character.
    mistyped = [
        re.sub("(....).", r"\g<1>0" if i % 4 else r"\1", line)
        for i, line in enumerate(lines)
    ]
    assert not fingerprints_match(
        fingerprint_blocks(lines), fingerprint_blocks(mistyped)
    ).any()
    expected = [
        i
        for i, line in enumerate(lines)
        if edit_similarity(line, " ".join(mistyped[i].split())) >= 0.8
    ]
    assert len(expected) > 12

    rows = dedup_lines(
        make_df([(1, "\n".join(lines)), (2, "\n".join(mistyped))])
    ).collect()
    assert {row.doc_id: row.removed_lines for row in rows} == {1: [], 2: expected}


def test_drop_duplicate_lines_handles_edge_cases():
    footer = prose(1, 30)
    content = prose(2, 30)
    long_line = prose(3, 30_000)
    reversed_footer = " ".join(reversed(footer.split()))
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E28)))
    rows = [
        (1, f"{footer}\n\n---\nÉcole, ‘Page’ 1\n{footer}\n"),
        (2, f"{with_words_replaced(footer, [7])}\n{content}\n---\n\n école page   1!"),
        (3, f"{reversed_footer}\nÉcole page 2\n{cjk_line}"),
        (4, footer.upper() + "\n"),
        (5, None),
        (6, ""),
        *[(7, f"{long_line}\n{content}")] * 2,
        (
            None,
            f"{with_words_replaced(long_line, [5, 29_000])}\nThe end\n{cjk_line[:20]}{cjk_line[21:]}。",
        ),
    ]
    deduplicated_rows = drop_duplicate_lines(
        with_clashing_columns(make_df(rows))
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in deduplicated_rows), key=str) == [
        (1, f"{footer}\n\n---\nÉcole, ‘Page’ 1\n"),
        (2, f"{content}\n---\n"),
        (3, f"{reversed_footer}\n{cjk_line}"),
        (5, None),
        (6, ""),
        *[(7, long_line)] * 2,
        (None, "The end"),
    ]
    assert preserves_clashing_columns(deduplicated_rows)


def test_deduplicates_short_boilerplate_differing_by_one_number():
    rows = [
        (
            page,
            f"Page {page} of 40\nCopyright {1980 + page} Example Press Ltd\nPart {page}",
        )
        for page in range(30)
    ]
    removed = {
        row.doc_id: row.removed_lines for row in dedup_lines(make_df(rows)).collect()
    }
    assert removed == {page: [0, 1, 2] if page else [] for page in range(30)}


def test_batch_without_words_has_no_fingerprints():
    assert _fingerprint_batch(pa.array(["", "--\n"]))[0].to_pylist() == [[], []]


def test_handles_empty_input():
    result_df = dedup_lines(make_df([]))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "text", "removed_lines"],
        [],
    )


def test_joins_line_texts_without_shuffle():
    texts_df = line_dedup._deduplicate_documents(
        make_df([(1, "a\nb"), (2, "c")], "document bigint, text string"), store
    )
    nodes_df = make_df(
        [(1, 1, 10), (2, 0, 20)], "document bigint, line_no int, node bigint"
    )
    lines_df = line_dedup._join_line_texts(texts_df, nodes_df, store)
    assert "- Exchange " not in lines_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, lines_df.collect())) == [(10, "b"), (20, "c")]


def test_deduplicates_repeated_document_rows():
    texts_df = make_df([(1, "a"), (1, "a"), (2, "a")], "document bigint, text string")
    assert sorted(
        map(tuple, line_dedup._deduplicate_documents(texts_df, store).collect())
    ) == [(1, "a"), (2, "a")]
