import random
import re

import duckdb
import pytest

from docklens.llm.decontamination import drop_contaminated, find_benchmark_passages
from docklens.llm.queries import benchmark_contamination
from docklens.statements import load_statement
from tests.llm.corpora import (
    make_df,
    preserves_clashing_columns,
    random_words,
    prose,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(item_ids)


def collect_contamination(documents, items, **options):
    rows = find_benchmark_passages(
        make_df(enumerate(documents)), make_df(items, ITEM_SCHEMA), **options
    ).collect()
    return [(row.n_words, row.hit_words, row.item_ids) for row in sorted(rows)]


@pytest.mark.parametrize(
    ("window", "pass_bytes"), [(10, 1 << 20), (4, 1 << 20), (10, 700)]
)
def test_search_matches_brute_force_on_small_vocabulary(window, pass_bytes):
    rng = random.Random(window)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "É", "longerthaneight"])
            + rng.choice([" ", ",\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate([0, 3, 5, 9, 10, 11, *range(14, 24)])
    ]
    documents = [generate_text(num_words) for num_words in [*range(14), *[400] * 20]]
    assert collect_contamination(
        documents, items, window=window, pass_bytes=pass_bytes
    ) == [brute_force_contamination(document, items, window) for document in documents]


def test_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    for method in ("toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(spark.range(0)), method, lambda *_: pytest.fail("a table was fetched")
        )
    items = [(1, TWELVE_WORDS), (2, "red green"), (3, "blue")]
    assert collect_contamination(
        [f"Blue, red, {TWELVE_WORDS}"], items, pass_bytes=8
    ) == [(14, [0, *range(2, 14)], ["1", "3"])]


def test_supports_shared_folder_on_hadoop_filesystem(configure, tmp_path):
    configure("fs.viewfs.mounttable.parts.link./shared", tmp_path.as_uri())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "docklens.runtime.shared_folder", lambda _: "viewfs://parts/shared"
        )
        assert collect_contamination([TWELVE_WORDS], [(1, TWELVE_WORDS)]) == [
            (12, list(range(12)), ["1"])
        ]


def test_matches_ten_word_overlap_but_not_nine():
    ten_word_overlap = "x ONE, two;three four five six seven eight nine\nten x"
    nine_word_overlap = "one two three four five six seven eight nine x"
    assert collect_contamination(
        [ten_word_overlap, nine_word_overlap],
        [(10, TWELVE_WORDS), (9, TWELVE_WORDS), (9, TWELVE_WORDS)],
    ) == [
        (12, list(range(1, 11)), ["10", "9"]),
        (10, [], []),
    ]


def test_ngrams_do_not_cross_document_boundaries():
    assert collect_contamination(
        ["red green", "blue", "Blue"], [(1, "red green blue"), (None, "blue")]
    ) == [
        (2, [], []),
        (1, [0], []),
        (1, [0], []),
    ]


def test_null_empty_and_very_long_texts():
    long_text = " ".join(random_words(1, 200_000)) + " " + TWELVE_WORDS
    assert collect_contamination(
        [None, "", "?!", long_text], [(1, TWELVE_WORDS), (2, None), (3, "")]
    ) == [
        *[(0, [], [])] * 3,
        (200_012, list(range(200_000, 200_012)), ["1"]),
    ]


def test_empty_tables():
    assert collect_contamination([], [(1, TWELVE_WORDS)]) == []
    assert collect_contamination([TWELVE_WORDS], []) == [(12, [], [])]


def test_drop_contaminated_preserves_clean_rows_duplicates_and_columns():
    documents_df = with_clashing_columns(
        make_df([(1, TWELVE_WORDS), (2, prose(2, 30)), (2, prose(2, 30)), (None, None)])
    )
    clean_rows = drop_contaminated(
        documents_df.withColumn("hit_words", documents_df.doc_id),
        make_df([(1, TWELVE_WORDS)], ITEM_SCHEMA),
    ).collect()
    assert sorted(str(row.hit_words) for row in clean_rows) == ["2", "2", "None"]
    assert preserves_clashing_columns(clean_rows)


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = sorted(
        connection.sql(load_statement("benchmark_contamination")).fetchall()
    )
    assert (
        sorted(map(tuple, benchmark_contamination(spark, data_dir).collect()))
        == expected
    )
    assert any(row[-1] for row in expected)
