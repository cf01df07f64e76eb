"""Test subword encoding against SentencePiece and brute-force segmentation."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from assayer.llm.jobs import PIECE_MODEL, piece_round_trip
from assayer.llm.piece_lattice import Lattice
from assayer.llm.pieces import PieceCodec, decode_pieces, encode_pieces, load_codec
from assayer.llm.words import to_code_points
from tests.llm.corpus import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents
from tests.support import assert_same_rows, read_rows

# Appending these bytes to a serialized model overrides its model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec.from_model(model)


def test_bpe_ids_match_sentencepiece(model, codec):
    rng = random.Random(0)
    fragments = [*"abeths =-.\n\x00é梦😀\U00013000", "  ", "in", "aa", "ll", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [char * count for char in " =a" for count in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_unigram_encoding_scores_at_least_as_high_as_sentencepiece(model, small):
    processor = SentencePieceProcessor(model_proto=model + UNIGRAM_TRAINER_SPEC)
    texts = sorted(
        {
            word
            for row in read_rows(small, "documents")
            for word in row["text"].split()
            if word.isalpha()
        }
    )
    encoded = (
        PieceCodec.from_model(model + UNIGRAM_TRAINER_SPEC)
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert processor.decode(encoded) == texts
    for actual_ids, reference_ids in zip(encoded, processor.encode(texts), strict=True):
        assert sum(processor.get_score(actual_ids)) >= sum(
            processor.get_score(reference_ids)
        )


def test_lattice_finds_optimal_segmentation():
    rng = random.Random(0)
    pieces = ["a", "b", "ab", "ba", "aa", "abb", "bab", "abab"]
    scores = [-rng.uniform(1, 4) for _ in pieces]

    def find_best_path(word):
        paths = [
            [piece_id, *find_best_path(word[len(piece) :])]
            for piece_id, piece in enumerate(pieces)
            if word.startswith(piece)
        ]
        return max(
            paths,
            key=lambda path: sum(scores[piece_id] for piece_id in path),
            default=[],
        )

    texts = ["".join(rng.choices("ab", k=9)) for _ in range(100)]
    lattice = Lattice(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        scores,
        byte_pair=False,
    )
    for text, ends, piece_ids in zip(
        texts, *lattice.segment(to_code_points(texts).reshape(-1, 9)), strict=True
    ):
        assert "".join(np.array(pieces)[piece_ids[ends]]) == text
        assert np.take(scores, piece_ids[ends]).sum() == pytest.approx(
            np.take(scores, find_best_path(text)).sum()
        )


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a"), max_size=5))
def test_arbitrary_text_round_trips(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_decode_skips_special_and_invalid_ids(codec):
    (ids,) = codec.encode(pa.array(["word"])).to_pylist()
    assert codec.decode(
        pa.array([[1, None, -5, *ids, 10**6, 2], [codec.byte_ids[0xC3]]])
    ).to_pylist() == ["word", "�"]


def test_round_trip_handles_edge_cases_and_empty_input(spark, many_slices):
    shared_codec = load_codec(spark, PIECE_MODEL)
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), shared_codec).drop("text"),
        shared_codec,
    )
    assert_same_rows(decoded_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_extra_columns_preserved(decoded_df)
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), shared_codec), shared_codec
        ).collect()
        == []
    )


def test_job_ids_match_sentencepiece(spark, small, model):
    processor = SentencePieceProcessor(model_proto=model)
    expected = [
        (row["doc_id"], processor.encode(row["text"]), True)
        for row in read_rows(small, "documents")
    ]
    assert_same_rows(
        piece_round_trip(spark, small).select("doc_id", "ids", "round_trip"), expected
    )
