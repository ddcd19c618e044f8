import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from siftline.llm import queries
from siftline.llm.corpus import EMBEDDINGS
from siftline.llm.max_score import ShardIndex, quantize_to_terms, top_k_search
from tests.helpers import read_raw_rows, collect_tuples
from tests.llm.corpora import create_test_df

SCHEMA = pa.schema({"id": pa.int64(), "terms": pa.map_(pa.int64(), pa.int64())})


def reference_top_k_search(query_rows, rows, k, exclude_own_id=True):
    scores_by_query = {}
    for query_id, query in query_rows:
        for row_id, terms in rows:
            if (
                None in (query_id, query, row_id, terms)
                or exclude_own_id
                and query_id == row_id
            ):
                continue
            score = sum(
                (weight or 0) * (terms.get(term) or 0) for term, weight in query.items()
            )
            scores = scores_by_query.setdefault(query_id, {})
            scores[row_id] = max(score, scores.get(row_id, score))
    return [
        (query_id, rank, row_id, scores[row_id])
        for query_id, scores in sorted(scores_by_query.items())
        for rank, row_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        )
    ]


def build_shard_index(vectors):
    sizes = np.array([len(terms) for terms in vectors])
    terms, weights = np.array([entry for terms in vectors for entry in terms.items()]).T
    return ShardIndex(np.arange(len(vectors)), sizes, terms, weights)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (
            row["vec_id"],
            {n: math.floor(256 * x) for n, x in enumerate(row["embedding"])},
        )
        for row in read_raw_rows(sample_dir, EMBEDDINGS)
    ]
    expected = reference_top_k_search(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert collect_tuples(queries.nearest_embeddings(spark, sample_dir)) == expected


@pytest.mark.parametrize(("k", "exclude_own_id"), [(4, True), (1000, False)])
def test_handles_ties_negative_weights_and_edge_cases_across_shards(
    spark, k, exclude_own_id
):
    rng = random.Random(k)
    term_lists = (
        [int(rng.expovariate(0.2)) for _ in range(rng.randrange(9))] for _ in range(400)
    )
    rows = [
        (n, {term: rng.randint(-2, 3) for term in terms})
        for n, terms in enumerate(term_lists)
    ]
    edge_cases = [
        (None, {0: 9}),
        (500, None),
        (501, {}),
        (502, {0: None, 1: 2}),
        (503, {0: -(2**25)}),
    ]
    rows += [*edge_cases, rows[1], *((504, {0: 9, n: 1}) for n in range(1, 40))]
    query_rows = rows[:40] + edge_cases
    input_dfs = create_test_df(spark, query_rows, SCHEMA), create_test_df(
        spark, rows, SCHEMA
    )
    result_df = top_k_search(
        *input_dfs, k, exclude_own_id, shard_rows=90, block_queries=16
    )
    assert collect_tuples(result_df) == reference_top_k_search(
        query_rows, rows, k, exclude_own_id
    )


def test_empty_input_returns_no_hits(spark):
    empty_df = create_test_df(spark, [], SCHEMA)
    single_row_df = create_test_df(spark, [(1, {1: 1})], SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df, 3).count()
        == top_k_search(single_row_df, empty_df, 3).count()
        == 0
    )


def test_quantizes_only_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    actual = [
        row[0] for row in df.select(quantize_to_terms(col("vector"), 256)).collect()
    ]
    assert actual == [{0: 128, 1: -1}, {}, None, None, None, None]


def test_non_essential_posting_list_is_probed_but_not_traversed(monkeypatch):
    index = build_shard_index(
        [{0: 1 + n % 3} | ({1: 50 + n} if n % 100 == 0 else {}) for n in range(1000)]
    )
    monkeypatch.setattr(index._postings[0], "traverse", None)
    ids, scores = index.best({0: 1, 1: 1}, 2)
    assert (ids.tolist(), scores.tolist()) == ([900, 800], [951, 853])


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        build_shard_index([{0: 2**40}]).best({0: -(2**40)}, 1)
