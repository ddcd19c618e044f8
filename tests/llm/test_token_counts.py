import random
import struct
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from siftline.llm import queries, words
from siftline.llm.corpus import get_tokenizer_path
from siftline.llm.token_counts import Lattice, count_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores):
    """Return a serialized unigram model that collapses whitespace and has no byte fallback."""
    unk_piece = field(1, field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        field(1, p.encode()) + b"\x15" + struct.pack("<f", s) for p, s in scores.items()
    )
    return (
        unk_piece + b"".join(field(1, piece) for piece in pieces) + UNIGRAM_TRAINER_SPEC
    )


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write the public vocabulary as a unigram model and return its path.

    Extreme scores are reduced in magnitude to avoid rounding errors in SentencePiece.
    """
    model_bytes = Path(get_tokenizer_path(queries.SCORED_VOCABULARY)).read_bytes()
    extreme_score, safe_score = (
        b"\x15" + struct.pack("<f", score) for score in (-1e9, -40_000)
    )
    path = tmp_path_factory.mktemp("unigram") / queries.SCORED_VOCABULARY
    path.write_bytes(
        model_bytes.replace(extreme_score, safe_score) + UNIGRAM_TRAINER_SPEC
    )
    return path


def count_sentencepiece_tokens(model_path, rows):
    processor = SentencePieceProcessor(model_file=str(model_path))
    return [(doc_id, len(processor.encode(text or ""))) for doc_id, text in rows]


def test_sample_counts_match_sentencepiece(
    spark, sample_dir, sample_texts, unigram_path
):
    counts_df = queries.unigram_token_counts(
        spark, sample_dir, str(unigram_path.parent)
    )
    assert_same_rows(
        counts_df.collect(), count_sentencepiece_tokens(unigram_path, sample_texts)
    )


def test_edge_cases_match_sentencepiece_with_small_cache_and_slices(
    spark, unigram_path, monkeypatch
):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), str(unigram_path))
    assert_same_rows(
        counts_df.collect(),
        count_sentencepiece_tokens(unigram_path, make_edge_case_rows()),
    )
    assert count_tokens(documents(spark, []), str(unigram_path)).count() == 0


def test_score_ties_and_consecutive_unknowns_match_sentencepiece(spark, tmp_path):
    pieces = ["▁", "a", "b", "ab", "aab", "bab", "▁a", "abba", "bbb", "xa"]
    path = tmp_path / "ties.model"
    path.write_bytes(build_unigram_model({piece: -len(piece) for piece in pieces}))
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("aaabbb xé", k=n % 25))) for n in range(1500)]
    counts_df = count_tokens(documents(spark, rows), str(path))
    assert_same_rows(counts_df.collect(), count_sentencepiece_tokens(path, rows))


def test_lattice_count_matches_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(12)),
    ]
    scores = {piece: -rng.randrange(1, 10**9) for piece in pieces}

    @cache
    def score_segmentations(word):
        prefixes = [piece for piece in scores if word.startswith(piece)]
        splits = [
            (prefix, tail)
            for prefix in prefixes
            for tail in score_segmentations(word[len(prefix) :])
        ]
        return [
            (scores[prefix] + score, count + 1) for prefix, (score, count) in splits
        ] or [(0, 0)]

    lattice = Lattice(scores, byte_fallback=False)
    for word in ("".join(rng.choices("ab", k=rng.randint(1, 10))) for _ in range(200)):
        assert lattice.count(word) == max(score_segmentations(word))[1]


def test_rejects_model_with_pieces_spanning_words(spark, tmp_path):
    path = tmp_path / "phrases.model"
    path.write_bytes(build_unigram_model({"▁": -1, "a▁b": -1}))
    with pytest.raises(ValueError, match="spans words"):
        count_tokens(documents(spark, []), str(path))
