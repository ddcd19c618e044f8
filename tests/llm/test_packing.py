import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siftline.errors import DataError
from siftline.llm import queries
from siftline.llm.corpus import get_tokenizer_path
from siftline.llm.packing import Capacity, pack_best_fit, pack_documents, pack_pieces
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, create_test_df, make_edge_case_rows

PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}
)


def reference_pieces(rows, tokenizer_name=queries.PACKING_TOKENIZER, max_tokens=4096):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece)


def assert_valid_packing(pieces, capacity=Capacity()):
    """Assert that offsets are contiguous and capacity limits hold, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    for lengths in sequences.values():
        usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return len(sequences)


def pieces_to_tuples(pieces):
    return [(p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces]


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_texts):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert_same_rows(pieces_to_tuples(pieces), reference_pieces(sample_texts))
    assert (
        assert_valid_packing(pieces)
        <= 1.01 * sum(piece.length for piece in pieces) / 4096 + 1
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, name):
    rows = [*make_edge_case_rows(), (50, "a " * 999), (51, "a " * 1000)]
    capacity = Capacity(1000)
    pieces = pack_documents(
        documents(spark, rows), get_tokenizer_path(name), capacity
    ).collect()
    assert_same_rows(pieces_to_tuples(pieces), reference_pieces(rows, name, 1000))
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    assert_valid_packing(pieces, capacity)


def test_respects_capacity_limits_in_every_group(spark):
    rng = random.Random(0)
    capacity = Capacity(tokens=100, documents=6, attention=3600)
    rows = [(n, 0, rng.choice([1, 2, rng.randint(1, 60)])) for n in range(2000)]
    df = create_test_df(spark, rows + [(None, None, 7)] * 1000, PIECE_SCHEMA)
    packed_df = pack_pieces(df, capacity, group_pieces=400)
    assert packed_df.columns == [*df.columns, "sequence_id", "offset"]
    pieces = packed_df.collect()
    assert_same_rows([piece[:-2] for piece in pieces], df.collect())
    assert_valid_packing(pieces, capacity)


def test_best_fit_selects_smallest_weighted_residual():
    lengths = np.array([6, 5, 2, 2, 1])
    by_tokens = Capacity(10, weights=(1, 0, 0))
    by_attention = Capacity(10, weights=(0, 0, 1))
    assert np.array(pack_best_fit(lengths, by_tokens)).tolist() == [
        [0, 1, 0, 0, 1],
        [0, 0, 6, 8, 5],
    ]
    lengths = np.array([7, 4, 4, 1])
    assert pack_best_fit(lengths, by_tokens)[0].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, by_attention)[0].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, Capacity(10, documents=2))[0].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, Capacity(10, documents=2, attention=49))[
        0
    ].tolist() == [0, 1, 1, 2]


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(DataError, match="3 pieces"):
        pack_pieces(
            create_test_df(
                spark, [(1, 0, 5), (2, 0, None), (3, 0, 0), (4, 0, 4097)], PIECE_SCHEMA
            )
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert pieces_to_tuples(packed_df.collect()) == list(reference_pieces(rows))
