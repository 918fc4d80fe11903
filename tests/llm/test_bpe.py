import hashlib
import itertools
import os
import random
import struct

import pytest
import tokenizers

from docklens.llm import bpe
from docklens.llm.queries import TOKENIZER_FILE, default_tokenizer, token_round_trip
from docklens.llm.tables import read_table
from docklens.llm.token_automaton import compile_merges
from tests.llm.corpora import (
    make_df,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def apply_merges_by_rank(word, merges):
    tokens = [bytes([value]) for value in word]
    for merge in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if (tokens[pos], tokens[pos + 1]) == merge:
                tokens[pos : pos + 2] = [b"".join(merge)]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocabulary = dict(BYTE_VOCAB)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        merge = rng.choice(tokens), rng.choice(tokens)
        if (token := b"".join(merge)) not in vocabulary and len(token) < 7:
            vocabulary[token] = len(vocabulary)
            tokens.append(token)
            merges.append(merge)
    automaton = compile_merges(vocabulary, merges)
    for word in (
        bytes(letters)
        for length in range(9)
        for letters in itertools.product(b"ab", repeat=length)
    ):
        assert automaton.encode(word) == [
            vocabulary[subword] for subword in apply_merges_by_rank(word, merges)
        ]


def test_rejects_merge_using_token_defined_later():
    with pytest.raises(ValueError, match="no new token"):
        compile_merges(
            BYTE_VOCAB | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_pre_tokenization_matches_tokenizers_library(library):
    texts = [
        f"a{chr(codepoint)}1{chr(codepoint)}!{chr(codepoint)}"
        for codepoint in [*range(0x3400), *range(0xE000, 0x20000, 7)]
    ]
    expected = [
        [
            end - start
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert [
        [len(word.decode()) for word in words]
        for words in bpe.split_words(texts).to_pylist()
    ] == expected


def test_edge_case_encodings_match_tokenizers_library_and_round_trip(
    tokenizer, library
):
    rng = random.Random(0)
    fragments = [
        "'",
        "s",
        "ll",
        "t",
        " ",
        " ",
        "\n",
        "\xa0",
        "é",
        "0",
        "=",
        "<|endoftext|>",
        "<|",
        "🚲",
        "語",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3_000)]
    texts += [None, "", "", "a" * 100_001, " " * 5_000 + "x", prose(0, 30_000)]
    rows = bpe.decode(
        bpe.encode(with_clashing_columns(make_df(enumerate(texts))), tokenizer),
        tokenizer,
    ).collect()
    assert len(rows) == len(texts)
    assert preserves_clashing_columns(rows)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(tokenizer, library):
    partial_emoji_ids = library.encode("🚲").ids[:1]
    token_id_lists = [None, [], [64, None, -1, 10**6, 65], partial_emoji_ids]
    rows = bpe.decode(
        make_df(enumerate(token_id_lists), "doc_id int, token_ids array<int>"),
        tokenizer,
    ).collect()
    assert [row.decoded for row in sorted(rows)] == [
        "",
        "",
        "ab",
        library.decode(partial_emoji_ids),
    ]


def test_empty_table(tokenizer):
    assert bpe.decode(bpe.encode(make_df([]), tokenizer), tokenizer).collect() == []


def test_round_trip_query_hashes_token_ids_and_text(spark, data_dir, library):
    expected = []
    for document in read_table(spark, data_dir, "documents").collect():
        ids = library.encode(document.text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), document.text.encode())
        )
        expected.append((document.doc_id, len(ids), *digests))
    assert sorted(map(tuple, token_round_trip(spark, data_dir).collect())) == sorted(
        expected
    )
