"""Tests that encoding and decoding match the sentencepiece library."""

import random
import struct
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    prose,
    sha256,
    table,
)
from wipeledger.llm.piece_encoder import PieceEncoder
from wipeledger.llm.piece_model import NORMAL, read_piece_model
from wipeledger.llm.queries import token_round_trip
from wipeledger.llm.tokenization import decode, encode


@pytest.fixture(scope="module")
def encoder(model) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(encoder.normalise(pa.array(texts, pa.string())))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" ▁.=-\r\nabeinrst", max_size=80), min_size=1, max_size=5
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_encode_matches_sentencepiece_for_single_and_concatenated_pieces(
    encoder, library, model
):
    rng = random.Random(1)
    texts = [f"\n{piece}" for piece in model.pieces]
    texts += ["".join(rng.choices(model.pieces, k=4)) for _ in range(20_000)]
    assert encode_texts(encoder, texts) == library.encode(texts)


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_with_tied_scores_and_unreachable_pieces(
    model, seed
):
    rng = random.Random(seed)
    num_special = model.kinds.index(NORMAL)
    merged_pieces = rng.sample(
        [
            "".join(letters)
            for size in (2, 3, 4, 5)
            for letters in product("ab", repeat=size)
        ],
        30,
    )
    scores = {piece: -rng.randrange(6) for piece in ["a", "b", *merged_pieces]}
    small_model = replace(
        model,
        pieces=[*model.pieces[:num_special], *scores],
        scores=[*model.scores[:num_special], *scores.values()],
        kinds=model.kinds[:num_special] + [NORMAL] * len(scores),
        adds_leading_space=False,
    )

    def encode_naive_bpe(text: str) -> list[int]:
        symbols = list(text)
        while candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return list(map(small_model.pieces.index, symbols))

    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    assert encode_texts(PieceEncoder(small_model), texts) == list(
        map(encode_naive_bpe, texts)
    )


def test_round_trip_matches_sentencepiece_for_edge_cases_and_long_texts(
    spark, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 300_000),
        "ab" * 100_000,
        " " * 100_000,
    ]
    encoded_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "ids", encode("text", model)
    )
    for row in (
        encoded_df.withColumn("decoded", decode("ids", model)).toArrow().to_pylist()
    ):
        assert row["ids"] == library.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["decoded"] == library.decode(row["ids"])


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model, library):
    rng = random.Random(2)
    edge_case_ids = [
        0,
        1,
        2,
        *(3 + byte for byte in " é€🙂▁".encode() + b"\xff\xed\xa0"),
        *library.encode(" a  the"),
    ]
    id_sequences = [
        None,
        [],
        *(rng.choices(edge_case_ids, k=rng.randint(1, 6)) for _ in range(3000)),
    ]
    decoded_df = table(
        spark, "ids array<int>", [(ids,) for ids in id_sequences]
    ).select("ids", decode("ids", model))
    assert [
        (ids, text)
        for ids, text in decoded_df.collect()
        if text != library.decode(ids or [1])
    ] == []


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, model, library):
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert invalid_df.select(encode("text", model)).first()[0][1:-1] == library.encode(
        "a�b"
    )


def test_round_trip_handles_empty_input_and_does_not_shuffle(spark, model):
    round_trip_df = table(spark, "text string", []).select(
        decode(encode("text", model), model)
    )
    assert round_trip_df.collect() == []
    assert "Exchange" not in get_physical_plan(round_trip_df)


def test_read_piece_model_rejects_non_bpe_model(model_path, tmp_path):
    # Append a synthetic trainer spec that declares a unigram model.
    (tmp_path / "other.model").write_bytes(
        Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not a merge model"):
        read_piece_model(str(tmp_path / "other.model"))
