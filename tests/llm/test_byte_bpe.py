import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from siftline.llm import byte_bpe, queries
from siftline.llm.corpus import get_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS))


def build_tiktoken_encoder(ranks):
    settings = {
        "pat_str": GPT2_SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def assert_round_trip(spark, rows, ranks):
    encode = build_tiktoken_encoder(ranks)
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks)
    actual = encoded_df.withColumn(
        "decoded", byte_bpe.decode(col("ids"), ranks)
    ).collect()
    assert_same_rows(
        actual, [(n, encode(text or ""), (text or "").encode()) for n, text in rows]
    )


def test_sample_matches_tiktoken(spark, sample_dir, sample_texts, ranks):
    encode = build_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in sample_texts:
        ids = np.array(encode(text or ""), "<u4")
        digests = sha256(ids).hexdigest(), sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir).collect(), expected)


def test_edge_cases_and_random_text_match_tiktoken(spark, ranks):
    rng = random.Random(0)
    alphabets = ["ab", "aeinst", " \n\t a1'.s", "é漢😀ßд ", "0-= "]
    texts = [
        "".join(rng.choices(chars, k=size))
        for chars in alphabets
        for size in (2, 9, 80, 500, 4000)
    ]
    assert_round_trip(
        spark, [*make_edge_case_rows(), *enumerate(texts), (1, "ha" * 50_000)], ranks
    )


def test_common_word_dictionary_does_not_change_results(
    spark, ranks, sample_texts, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "SAMPLE_DOCUMENTS", 15)
    monkeypatch.setattr(byte_bpe, "DICTIONARY_WORDS", 1000)
    monkeypatch.setattr(byte_bpe, "BLOCK_WORDS", 2000)
    assert_round_trip(spark, [*sample_texts[:30], *make_edge_case_rows()[:9]], ranks)


def test_arbitrary_merge_ranks_match_tiktoken(spark):
    tokens = [b"aba", b"bab", b"ab", b"aaa", b"ba", b"aa", b"bbbb"]
    ranks = {
        token: rank
        for rank, token in enumerate(tokens + [bytes([n]) for n in range(256)])
    }
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 40), 900]]
    assert_round_trip(spark, list(enumerate([*texts, "bbbb", "bbbbb"])), ranks)


def test_pretokenization_of_recent_unicode_matches_tiktoken(spark):
    # These two tokens can form only if a four-byte character is in the same word as the previous one.
    tokens = [b"a\xf0", b"1\xf0", *(bytes([n]) for n in range(256))]
    letters = "\U00010570\U00031350\U000105c0"
    digits = "\U00016ac0\U00011f50\U00010d40"
    texts = [f"a{char} 1{char}" for char in f"{letters}{digits}\U0001fae8\U0003fffd"]
    assert_round_trip(
        spark, list(enumerate(texts)), {token: n for n, token in enumerate(tokens)}
    )


def test_handles_empty_input_and_unknown_ids(spark):
    ranks = {bytes([n]): n for n in range(256)}
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0
    ids_df = spark.createDataFrame(
        [([104, None, -1, 999, 105],), (None,)], "ids array<int>"
    )
    assert ids_df.select(byte_bpe.decode(col("ids"), ranks)).collect() == [
        (b"hi",),
        (None,),
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})
