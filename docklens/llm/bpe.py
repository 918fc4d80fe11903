"""Byte-level BPE: encode text to token ids with a tokenization automaton, and decode via its arc labels."""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docklens.llm.frames import add_arrow_columns, text_or_empty
from docklens.llm.token_automaton import TokenAutomaton, compile_merges
from docklens.llm.words import sizes_to_offsets

# Character classes and English contractions used in byte-level pre-tokenization.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = r"[\t-\r\x85\p{Z}]"
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

# Tokenizer files store these bytes as is and remap all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Per-task token cache limits: number of entries, and size of a cached word in bytes.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 300_000, 64


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer: the automaton, the bytes (arc labels) of each token id, and a special-token-to-id map."""

    automaton: TokenAutomaton
    labels: pa.Array
    special_tokens: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Compile a local byte-level BPE ``tokenizer.json``. Truncation and padding settings are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        model = config["model"]
        vocab = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        automaton = compile_merges(
            vocab, [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs]
        )

        labels = {token_id: label for label, token_id in vocab.items()}
        labels |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        return cls(
            automaton,
            pa.array(
                [labels.get(token_id, b"") for token_id in range(max(labels) + 1)]
            ),
            special_tokens,
        )


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a new ``token_ids`` column, in a single scan with no shuffle.

    No special tokens are inserted, but any that appear in a document are mapped to their ids. Null
    and empty texts produce no tokens. Texts and words are never truncated, and encoding time is linear
    in their length. Duplicate rows are each encoded. Lookup table size depends only on the vocabulary.
    """
    encoder = _Encoder(tokenizer.automaton, tokenizer.special_tokens)
    return add_arrow_columns(
        documents, encoder.encode_batch, "token_ids array<int>", text_or_empty()
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column by concatenating their arc labels, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes become replacement characters.
    """
    return add_arrow_columns(
        encoded,
        functools.partial(_decode_batch, tokenizer.labels),
        "decoded string",
        "token_ids",
    )


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker per task instead of two.

    Also adds ``ids_sha256``, the hex digest of the ids as little-endian unsigned 32-bit integers.
    """
    encoder = _Encoder(tokenizer.automaton, tokenizer.special_tokens)
    labels = tokenizer.labels

    def round_trip_batch(texts: pa.Array) -> tuple:
        (token_ids,) = encoder.encode_batch(texts)
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in token_ids
        ]
        return token_ids, *_decode_batch(labels, token_ids), digests

    return add_arrow_columns(
        documents,
        round_trip_batch,
        "token_ids array<int>, decoded string, ids_sha256 string",
        text_or_empty(),
    )


def split_words(texts: list[str], special_tokens: Iterable[str] = ()) -> pa.ListArray:
    """Pre-tokenize each text into words, returned as bytes. BPE merges never cross word boundaries.

    A word is a special token, a contraction such as ``'ll``, a run of letters, numbers or other
    symbols with an optional leading space, or the remaining whitespace between them.
    """
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_texts = [
        re.split(f"({special_pattern})", text) if special_pattern else [text]
        for text in texts
    ]
    segments = [segment for text_segments in split_texts for segment in text_segments]
    segment_offsets = sizes_to_offsets(np.array([len(segment) for segment in segments]))
    joined = "".join(segments)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)

    is_word_start = np.ones(len(code_points) + 1, np.bool_)
    is_word_start[1:-1] = char_classes[1:] != char_classes[:-1]
    after_space = (
        np.flatnonzero(is_word_start[1:-1] & (char_classes[:-1] == _SPACE)) + 1
    )
    after_space = after_space[~np.isin(after_space, segment_offsets, kind="table")]
    is_word_start[after_space] = code_points[after_space - 1] != ord(" ")
    is_word_start[after_space - 1] = True
    is_word_start[segment_offsets] = True

    special_flags = (
        i % 2 for text_segments in split_texts for i in range(len(text_segments))
    )
    for start, end, is_special in zip(
        segment_offsets.tolist(), segment_offsets[1:].tolist(), special_flags
    ):
        for span_start, span_end in (
            [(start, end)]
            if is_special
            else map(re.Match.span, _CONTRACTION.finditer(joined, start, end))
        ):
            if is_word_start[span_start]:
                is_word_start[span_start + 1 : span_end], is_word_start[span_end] = (
                    False,
                    True,
                )

    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    word_offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(byte_offsets[word_offsets]), pa.py_buffer(data)]
    text_offsets = np.searchsorted(
        word_offsets, sizes_to_offsets(np.array([len(text) for text in texts]))
    )
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(text_offsets.astype(np.int32), words)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, looking up each distinct value only once."""
    counts = np.bincount(code_points, minlength=1)
    distinct = np.flatnonzero(counts)
    characters = pa.array(map(chr, distinct.tolist()), pa.string())
    class_lookup = np.full(len(counts), _OTHER, np.uint8)
    class_lookup[distinct[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
    class_lookup[distinct[np.asarray(pc.utf8_is_numeric(characters))]] = _NUMBER
    class_lookup[
        distinct[np.asarray(pc.match_substring_regex(characters, _WHITE_SPACE))]
    ] = _SPACE
    return class_lookup[code_points]


class _Encoder(dict):
    """An encoder that caches packed token ids by word and runs the automaton on a cache miss."""

    def __init__(
        self, automaton: TokenAutomaton, special_tokens: dict[str, int]
    ) -> None:
        self._automaton = automaton
        self._special_tokens = special_tokens

    def __missing__(self, word: bytes) -> bytes:
        special_id = self._special_tokens.get(word.decode())
        packed_ids = array(
            "i", self._automaton.encode(word) if special_id is None else [special_id]
        ).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_BYTES:
            self[word] = packed_ids
        return packed_ids

    def encode_batch(self, texts: pa.Array) -> tuple[pa.Array]:
        """Encode a batch of texts into lists of token ids."""
        words = split_words(texts.to_pylist(), self._special_tokens)
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = pa.array(
            list(map(self.__getitem__, np.asarray(dict_encoded.dictionary))),
            pa.binary(),
        )
        packed_ids = pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, ids_by_word.take(dict_encoded.indices)
            ),
            b"",
        )
        offsets = sizes_to_offsets(pc.binary_length(packed_ids).to_numpy() // 4).astype(
            np.int32
        )
        return (
            pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids.to_pylist()), np.int32)
            ),
        )


def _decode_batch(labels: pa.Array, token_ids: pa.Array) -> tuple[list[str]]:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    token_bytes = labels.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(labels)))
    ).fill_null(b"")
    offsets = sizes_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    ).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
    return ([text.decode(errors="replace") for text in joined.to_pylist()],)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
