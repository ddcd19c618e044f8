"""Exact top-k inner product search over sparse integer vectors, with MaxScore pruning.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index for one shard and runs one query block against it. The per-shard top-k
results are then merged.

Each query term has an upper bound on its score contribution. The terms with the smallest bounds,
which together cannot reach the current k-th best score, are non-essential. Only the essential
terms' postings are traversed. The others are probed for the remaining candidate rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from siftline.errors import require_at_least_one
from siftline.llm.arrays import list_sizes, sizes_to_offsets
from siftline.llm.vectors import is_finite_vector
from siftline.operators.ranking import rank_top_n_per_group
from siftline.workspace import materialize_as_parquet

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384

_HIT_SCHEMA = "query_id bigint, id bigint, score bigint"
_MIN_BLOCK_QUERIES = 64


def quantize_to_terms(vector: Column, scale: int) -> Column:
    """Quantize a dense vector into a map from dimension to weight ``floor(scale * x)``.

    Returns null if the vector is null or contains a null or non-finite component.
    """

    def to_term(value: Column, dimension: Column) -> Column:
        return struct(dimension.cast("bigint"), floor(value.cast("double") * scale))

    return when(is_finite_vector(vector), map_from_entries(transform(vector, to_term)))


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    Both inputs need ``id`` and ``terms``, a map from integer terms to signed integer weights; other
    columns are ignored. The score is the inner product, so it is 0 when no terms are shared. Ties
    are broken by ascending id. Rows with a null id or null terms are skipped, null weights count as
    0, and duplicate ids keep only their highest score. If the weights could overflow a 64-bit
    score, the search fails instead of returning an incorrect ranking.
    """
    require_at_least_one(k=k, shard_rows=shard_rows, block_queries=block_queries)
    queries = _materialize_vectors(queries)
    rows = _materialize_vectors(rows)
    num_shards = max(1, math.ceil(rows.count() / shard_rows))
    num_queries = queries.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(
        math.ceil(2 * parallelism / num_shards), num_queries // _MIN_BLOCK_QUERIES
    )
    num_blocks = max(1, math.ceil(num_queries / block_queries), min_blocks)

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ):
        bucket_id = pmod(xxhash64("id", "weights"), lit(buckets)).cast("int")
        replica_id = explode(sequence(lit(0), lit(replicas - 1)))
        return (
            df.withColumn(bucket_col, bucket_id)
            .withColumn(replica_col, replica_id)
            .groupBy("shard", "block")
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id)

    hits = (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(bucket_and_replicate(rows, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_shard, _HIT_SCHEMA)
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    top_hits = rank_top_n_per_group(hits, ["query_id"], [desc("score"), "id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "id", "score")


class Postings:
    """One term's posting list in a shard, stored densely if at least half the rows contain it."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int):
        self.lowest = min(int(weights.min()), 0)
        self.highest = max(int(weights.max()), 0)
        self._rows, self._weights = rows, weights
        if 2 * len(rows) >= shard_size:
            self._rows = None
            self._weights = np.zeros(shard_size, np.int64)
            self._weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return the upper bound on this term's score contribution for the given query weight."""
        return query_weight * (self.highest if query_weight > 0 else self.lowest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        """Add this term's contribution to ``scores`` in place for every row that contains it."""
        scores[slice(None) if self._rows is None else self._rows] += (
            query_weight * self._weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up this term's weight for the given rows."""
        if self._rows is None:
            return self._weights[rows]
        positions = np.minimum(np.searchsorted(self._rows, rows), len(self._rows) - 1)
        return np.where(self._rows[positions] == rows, self._weights[positions], 0)


class ShardIndex:
    """A shard's inverted index. Row ``r`` has ``sizes[r]`` entries in ``terms`` and ``weights``."""

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ):
        self.ids = ids
        self._repeated_ids = len(ids) - len(np.unique(ids))
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        rows = np.split(np.repeat(np.arange(len(ids)), sizes)[order], starts[1:])
        posting_lists = zip(
            unique_terms.tolist(), rows, np.split(weights[order], starts[1:])
        )
        self._postings = {
            term: Postings(*postings, len(ids)) for term, *postings in posting_lists
        }

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` distinct ids and their scores, in descending score order."""
        rows, scores = self.competitive_rows(query, k + self._repeated_ids)
        order = np.lexsort((self.ids[rows], -scores))
        first_indices = np.sort(np.unique(self.ids[rows[order]], return_index=True)[1])[
            :k
        ]
        return self.ids[rows[order[first_indices]]], scores[order[first_indices]]

    def competitive_rows(
        self, query: dict[int, int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows and their exact scores, including the top ``k`` and all ties."""
        terms = [
            (self._postings[t], w)
            for t, w in query.items()
            if w and t in self._postings
        ]
        if sum(abs(w) * max(p.highest, -p.lowest) for p, w in terms) >= 2**63:
            raise OverflowError("these weights are too large for 64-bit scores")
        terms.sort(key=lambda term: -term[0].bound(term[1]))
        bounds = [postings.bound(query_weight) for postings, query_weight in terms]
        scores, remaining_bound, cursor = (
            np.zeros(len(self.ids), np.int64),
            sum(bounds),
            0,
        )

        def traverse_until_bound_below(cutoff: float) -> None:
            nonlocal remaining_bound, cursor
            while cursor < len(terms) and remaining_bound >= cutoff:
                postings, query_weight = terms[cursor]
                postings.traverse(query_weight, scores)
                remaining_bound, cursor = remaining_bound - bounds[cursor], cursor + 1

        # Seed the pruning threshold by fully scoring the top rows from the highest-bound terms.
        traverse_until_bound_below(remaining_bound / 3)
        k = min(k, len(scores))
        top_rows = np.argpartition(scores, -k)[-k:]
        remainder = sum(
            query_weight * postings.probe(top_rows)
            for postings, query_weight in terms[cursor:]
        )
        threshold = int((scores[top_rows] + remainder).min())

        traverse_until_bound_below(threshold)
        (rows,) = (scores >= threshold - remaining_bound).nonzero()
        scores = scores[rows]
        for (postings, query_weight), bound in zip(terms[cursor:], bounds[cursor:]):
            scores += query_weight * postings.probe(rows)
            remaining_bound -= bound
            (competitive,) = (scores >= threshold - remaining_bound).nonzero()
            rows, scores = rows[competitive], scores[competitive]
        return rows, scores


def _materialize_vectors(vectors: DataFrame) -> DataFrame:
    terms = map_filter(
        col("terms").cast("map<bigint, bigint>"), lambda _, weight: weight != 0
    )
    valid_vectors = vectors.select(
        col("id").cast("bigint"), terms.alias("terms")
    ).dropna()
    arrays = (map_keys("terms").alias("terms"), map_values("terms").alias("weights"))
    return materialize_as_parquet(valid_vectors.select("id", *arrays).distinct())


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    flattened = (terms.flatten().to_numpy(), weights.flatten().to_numpy())
    return vectors["id"].to_numpy(), list_sizes(terms), *flattened


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        index = ShardIndex(*_flatten_vectors(shard))
        query_ids, sizes, terms, weights = _flatten_vectors(block)
        offsets = sizes_to_offsets(sizes)
        for query_id, term_slice in zip(query_ids, map(slice, offsets, offsets[1:])):
            query = dict(zip(terms[term_slice].tolist(), weights[term_slice].tolist()))
            ids, scores = index.best(query, k + exclude_own_id)
            query_hits = np.stack([np.full(len(ids), query_id), ids, scores])
            hits.append(
                query_hits[:, ids != query_id][:, :k] if exclude_own_id else query_hits
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])
