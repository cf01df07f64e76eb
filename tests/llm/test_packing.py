"""Test sequence packing against tokenizer output and the lower bound on sequence count."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from assayer.llm.jobs import PACKING_TOKENIZER
from assayer.llm.packing import PackingStrategy, assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

SPACING_ROWS = [
    (1, "it 's it's ' s ΟΔΟΣ é e ́ a b\x85c ...!\n!"),
    (2, "a<|endoftext|> b"),
]


def _assert_no_gaps(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_token_ids_match_tokenizer(spark, many_slices, file):
    rows = [
        *EDGE_CASE_ROWS,
        *SPACING_ROWS,
        *[(100 + size, "a" + " a" * size) for size in (61, 62, 63, 126, 127)],
    ]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(ids), 64)
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in starts
        )
    packed_df = pack_documents(
        documents(spark, rows), file, 1, PackingStrategy(capacity=64)
    )
    pieces = packed_df.collect()
    assert (
        Counter(
            (piece.doc_id, piece.piece, piece.start, bytes(piece.ids))
            for piece in pieces
        )
        == expected
    )
    sequence_lengths = _assert_no_gaps(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == sequence_lengths
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_tree_merge_combines_underfilled_sequences_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 12))) for doc_id in range(120)
    ]
    pieces = pack_documents(
        documents(spark, rows, 20),
        PACKING_TOKENIZER,
        1,
        PackingStrategy(capacity=512, fan_in=3),
    ).collect()
    sequence_lengths = _assert_no_gaps(pieces, 512)
    assert (
        len(pieces) == len(rows)
        and len(sequence_lengths) == math.ceil(sequence_lengths.total() / 512) < 10
    )


@pytest.mark.parametrize("tasks, copies", [(2, 40), (4, 16)])
def test_sequences_beyond_carry_limit_are_still_merged(spark, tasks, copies):
    text_expr = f"repeat('a ', IF(id < {copies}, 38, 22)) AS text"
    docs_df = spark.range(2 * copies, numPartitions=tasks).selectExpr(
        "id AS doc_id", text_expr
    )
    pieces = pack_documents(
        docs_df, PACKING_TOKENIZER, 1, PackingStrategy(capacity=64, carry=8, fan_in=2)
    ).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(2 * copies))
    assert list(_assert_no_gaps(pieces, 64).values()) == [39 + 23] * copies


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert PackingStrategy(capacity=10).best_fit(
        np.array([1, 4, 7, 5, 3])
    ).tolist() == [1, 1, 0, 1, 0]


def test_carry_limits_open_sequences_per_round():
    strategy = PackingStrategy(capacity=100, carry=3)
    lengths = np.arange(51, 101)
    placements = strategy.places(np.arange(50), lengths, strategy.best_fit(lengths))
    assert lengths[placements["open"]].tolist() == [51, 52, 53]


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), PACKING_TOKENIZER, 1).isEmpty()
