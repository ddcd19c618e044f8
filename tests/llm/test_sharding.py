import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from siftline.llm import queries
from siftline.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

NUM_KEYS = 40_000


def count_shard_transitions(spark, old_weights, new_weights):
    shard_cols = [
        rendezvous_shard(col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()


def assert_contiguous_slots(rows):
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def test_document_shards_covers_all_sample_documents(spark, sample_dir, sample_texts):
    rows = queries.document_shards(spark, sample_dir).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in sample_texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded_docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)


def test_distribution_matches_weights_and_keys_move_only_to_new_shard(spark):
    old_weights = {0: 1, 5: 2, 9: 5}
    counts = count_shard_transitions(spark, old_weights, old_weights | {3: 2})
    assert all(new in (old, 3) for old, new, _ in counts)
    for shard, weight in old_weights.items():
        fraction = sum(count for old, _, count in counts if old == shard) / NUM_KEYS
        assert fraction == pytest.approx(weight / 8, abs=0.01)
    assert sum(
        count for _, new, count in counts if new == 3
    ) / NUM_KEYS == pytest.approx(0.2, abs=0.01)


def test_removing_shard_reassigns_only_its_keys(spark):
    counts = count_shard_transitions(
        spark, uniform_shard_weights(4), {0: 1, 2: 1, 3: 1}
    )
    assert {old for old, new, _ in counts if old != new} == {1}


def test_assign_shards_preserves_rows_with_edge_case_and_hot_keys(spark):
    docs_df = documents(spark, make_edge_case_rows() + [(77, "hot")] * 500)
    rows = assign_shards(docs_df, "doc_id", uniform_shard_weights(3)).collect()
    assert_same_rows([row.record for row in rows], docs_df.collect())
    keys = {row.record.doc_id for row in rows}
    assert len({(row.record.doc_id, row.shard) for row in rows}) == len(keys)
    assert_contiguous_slots(rows)
    assert (
        assign_shards(documents(spark, []), "doc_id", uniform_shard_weights(3)).count()
        == 0
    )


def test_write_shards_stores_records_in_assigned_shards(spark, out):
    docs_df = documents(spark, make_edge_case_rows())
    weights = uniform_shard_weights(3)
    write_shards(docs_df, "doc_id", weights, out)
    expected_df = docs_df.select(
        "doc_id", "text", rendezvous_shard(col("doc_id"), weights)
    )
    written_df = spark.read.parquet(out).select("doc_id", "text", "shard")
    assert_same_rows(written_df.collect(), expected_df.collect())


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), weights)
