"""Test encoding and decoding against the SentencePiece library. All texts are synthetic."""

import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.llm.piece_model import load_piece_model
from meritflow.llm.piece_table import PrefixTable, build_merge_histories
from meritflow.llm.queries import PIECE_MODEL_FILE
from meritflow.llm.sentence_pieces import decode_pieces, encode_pieces, piece_round_trip
from tests.llm.corpora import (
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    get_executed_plan,
)


def read_model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


def load_reference_processor(
    serialized: bytes | None = None,
) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_proto=serialized or read_model_bytes()
    )


def edge_case_texts() -> list[str]:
    """Return single-character runs (tied merges) and random mixes of pieces and special symbols."""
    rng = random.Random(0)
    pieces = sorted(load_piece_model(PIECE_MODEL_FILE).ids)
    symbols = [*"▁ \n\r\t\0�﻿🎓𝔘க", "  ", "<s>", "</s>", "<unk>", "<0x41>", "é"]
    runs = [
        f"{affix}{char * n}{affix}"
        for char in " ▁=.a\r"
        for n in range(70)
        for affix in ("", "x")
    ]
    mixed = (
        "".join(rng.choices(pieces, k=8) + rng.choices(symbols, k=3))
        for _ in range(3000)
    )
    return [
        *runs,
        *symbols,
        *(text[i % 7 :] + text for i, text in enumerate(mixed)),
        "ab" * 50_000,
    ]


def reference_merge(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=8
    ),
    st.text("aabbc", max_size=40),
)
def test_prefix_table_matches_reference_for_arbitrary_scores(scores, text):
    assert PrefixTable(scores, build_merge_histories(scores)).split(
        text
    ) == reference_merge(text, scores)


def test_ids_and_decoded_text_match_reference(spark):
    documents = [*edge_case_documents(), *enumerate(edge_case_texts())]
    processor = load_reference_processor()
    model = load_piece_model(PIECE_MODEL_FILE)
    result_df = piece_round_trip(
        create_documents_df(spark, documents), model, add_end=True
    )
    encoded = [(i, processor.encode(text or "", add_eos=True)) for i, text in documents]
    expected = [(doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded]
    assert normalise_row_order(result_df.collect()) == normalise_row_order(expected)


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(1)
    processor = load_reference_processor()
    model = load_piece_model(PIECE_MODEL_FILE)
    id_pool = [0, 1, 2, *(model.ids[piece] for piece in (" ", "  ", " the", "a", "é"))]
    id_pool += [
        model.byte_ids[byte]
        for byte in b" A\xc3\xa9\xe2\x96\x81\xf0\x9f\x8e\x93\xed\xa0\xff"
    ]
    rows = [(i, rng.choices(id_pool, k=1 + i % 9)) for i in range(3000)]
    edge_cases = {
        -1: (None, ""),
        -2: ([], ""),
        -3: ([None, -5, 32_000, 10**6, model.ids[" a"]], "a"),
    }
    ids_df = spark.createDataFrame(
        rows + [(i, ids) for i, (ids, _) in edge_cases.items()],
        "id int, ids array<int>",
    )
    decoded = dict(ids_df.select("id", decode_pieces(F.col("ids"), model)).collect())
    expected = {i: processor.decode(ids) for i, ids in rows}
    assert decoded == expected | {i: text for i, (_, text) in edge_cases.items()}


def test_model_without_dummy_prefix_matches_reference_with_bos_and_eos(spark, tmp_path):
    # Protobuf merges repeated occurrences of a message field; this one disables the leading space.
    serialized = read_model_bytes() + b"\x1a\x02\x18\x00"
    (tmp_path / "bare.model").write_bytes(serialized)
    model = load_piece_model("bare.model", tmp_path)
    processor = load_reference_processor(serialized)
    texts = ["", "", " two  words", "word", ""]
    ids = encode_pieces(F.col("text"), model, add_start=True, add_end=True)
    result_df = create_documents_df(spark, enumerate(texts), 1).select(
        "doc_id", ids, decode_pieces(ids, model)
    )
    encoded = processor.encode(texts, add_bos=True, add_eos=True)
    assert sorted(result_df.collect()) == [
        *zip(range(5), encoded, processor.decode(encoded))
    ]


@pytest.mark.parametrize(
    ("addition", "reason"),
    [
        (b"\x12\x02\x18\x01", "type"),
        (b"\x1a\x02\x20\x01", "white space"),
        (b"\x1a\x03\x12\x01x", "character map"),
        (b"\x0f", "not a SentencePiece model"),
    ],
)
def test_rejects_unsupported_models(tmp_path, addition, reason):
    (tmp_path / "other.model").write_bytes(read_model_bytes() + addition)
    with pytest.raises(InputError, match=reason):
        load_piece_model("other.model", tmp_path)


def test_round_trip_handles_empty_input_and_does_not_shuffle(spark):
    model = load_piece_model(PIECE_MODEL_FILE)
    assert piece_round_trip(create_documents_df(spark, []), model).collect() == []
    nulls_df = piece_round_trip(
        spark.range(2).selectExpr("id AS doc_id", "string(NULL) text"), model
    )
    assert "Exchange" not in get_executed_plan(nulls_df) and nulls_df.collect() == [
        (0, [], ""),
        (1, [], ""),
    ]
