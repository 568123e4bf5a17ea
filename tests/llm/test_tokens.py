"""Test encoding and decoding against a naive BPE implementation and the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meritflow import InputError
from meritflow.llm import batches, tokens
from meritflow.llm.batches import lengths_to_bounds
from meritflow.llm.bpe import PrefixEncoder
from meritflow.llm.tokens import decode, encode, load_vocabulary, round_trip
from tests.llm.corpora import (
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic fragments, combined at random into deliberately garbled text.
TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\u00a0\u2003\u3000\u200d\u0301\0.,'!-_7²½",
    *"a b the The 's 'll n't é É ß İ Σ ΟΔΟΣ ǅ ﬁ 한 中文 கமல 🎓 ... </w> aaaa 2025 Å".split(),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "  ",
        " word",
        " über",
    ),
]


def load_reference_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def tokenize_reference(file: str, texts: list[str | None]) -> list[tuple[bytes, str]]:
    tokenizer = load_reference_tokenizer(file)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for ids in encoded
    ]


def bpe_merge_reference(
    word: list[int], n_symbols: int, merges: list[tuple[int, int]]
) -> list[int]:
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(zip(word, word[1:])) if p in merges
    ]:
        rank, i = min(candidates)
        word = [*word[:i], n_symbols + rank, *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(10))
def test_prefix_encoder_matches_reference_for_random_merges(seed):
    rng, n_symbols = random.Random(seed), 2 + seed % 2
    merges = []
    while len(merges) < 30:
        pair = tuple(rng.randrange(min(n_symbols + len(merges), 12)) for _ in range(2))
        merges += [] if pair in merges else [pair]
    words = [rng.choices(range(n_symbols), k=rng.randrange(25)) for _ in range(700)]
    symbols = np.array([symbol for word in words for symbol in word])
    token_ids, bounds = PrefixEncoder(n_symbols, merges).encode(
        symbols, lengths_to_bounds([*map(len, words)])
    )
    expected = [bpe_merge_reference(word, n_symbols, merges) for word in words]
    assert [part.tolist() for part in np.split(token_ids, bounds[1:-1])] == expected


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_round_trip_matches_reference_on_garbled_text(file, monkeypatch):
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(batches, "_REMEMBERED_BYTES", 30_000)
    rng = random.Random(4)
    vocabulary = load_vocabulary(file)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(4000)
    ]
    texts += ["a" * 30_001, "".join(map(chr, range(0xD800))), None]
    encoded = pa.concat_arrays(list(vocabulary.task_encoder()(pa.array(texts))))
    actual = zip(encoded.to_pylist(), vocabulary.decode_block(encoded).to_pylist())
    assert list(actual) == tokenize_reference(file, texts)


def test_round_trip_matches_reference_on_edge_cases(spark):
    doc_ids, texts = zip(*edge_case_documents())
    result_df = round_trip(
        create_documents_df(spark, edge_case_documents()),
        load_vocabulary(TOKENIZER_FILES[0]),
    )
    expected = [
        (i, len(ref[0]) // 4, *ref)
        for i, ref in zip(doc_ids, tokenize_reference(TOKENIZER_FILES[0], texts))
    ]
    assert normalise_row_order(result_df.collect()) == normalise_row_order(expected)


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = load_vocabulary(TOKENIZER_FILES[1])
    decoded_col = decode(encode(F.col("text"), vocabulary), vocabulary)
    actual = (
        create_documents_df(spark, edge_case_documents())
        .select("doc_id", decoded_col)
        .collect()
    )
    assert normalise_row_order(actual) == normalise_row_order(
        (i, text or "") for i, text in edge_case_documents()
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(file):
    ids = [127, 64, 2**32 - 1, 172, 253, 60_000]
    decoded = load_vocabulary(file).decode_block(
        pa.array([np.array(ids, "<u4").tobytes()])
    )
    assert decoded.to_pylist() == [
        load_reference_tokenizer(file).decode(ids, skip_special_tokens=False)
    ]


def test_rejects_missing_or_unsupported_tokenizer_file(tmp_path):
    with pytest.raises(InputError, match="no tokenizer file"):
        load_vocabulary("none.json", tmp_path)
    config = json.loads(load_reference_tokenizer(TOKENIZER_FILES[0]).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="normalizer"):
        load_vocabulary("other.json", tmp_path)


def test_empty_input_returns_no_rows(spark):
    assert (
        round_trip(
            create_documents_df(spark, []), load_vocabulary(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
