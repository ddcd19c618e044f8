"""Near-duplicate embedding detection with inverted lists of product-quantized residuals (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is a member of its nearest list and
also a query that probes enough lists to meet the recall target. The lists are concatenated and
partitioned into equal-sized shards, which splits skewed lists, and each shard's queries are divided
into blocks. A task compares one block with one shard using distance table lookups, then verifies
the remaining candidates by exact cosine similarity. It emits only a link count per vector and
enough edges to preserve connectivity, never the full set of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from siftline.errors import require_at_least_one
from siftline.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_python_list,
    list_sizes,
    sizes_to_offsets,
)
from siftline.llm.components import Edges, connected_components, compute_spanning_edges
from siftline.llm.quantization import (
    SUBSPACE_WIDTH,
    CALIBRATION_PAIRS,
    ProbeSettings,
    Quantizer,
)
from siftline.llm.vectors import as_matrix, is_finite_vector, normalize_rows
from siftline.operators.joins import LookupTable
from siftline.workspace import materialize_as_parquet

MIN_COSINE = 0.9

_MIN_CALIBRATION_VECTORS = 1000
_PAIRS_PER_BATCH = 250_000
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Index training and sharding settings. Every vector is indexed and queried regardless.

    The quantizer is trained on the distinct vectors with the smallest hashes: 40 per list, capped
    at ``max_sample_values`` values in total, which also bounds the size of the quantizer. Probing
    is tuned to reach ``recall`` for pairs right at the cosine threshold, and is calibrated on the
    next 4,000 vectors, which are held out from training. Fewer than 1,000 held-out vectors are not
    enough for calibration, so in that case all lists are probed.
    """

    recall: float = 0.99
    max_sample_values: int = 16_000_000
    shard_values: int = 1_000_000
    block_values: int = 2_000_000
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {self.recall}")
        require_at_least_one(
            max_sample_values=self.max_sample_values,
            shard_values=self.shard_values,
            block_values=self.block_values,
        )


def cluster_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if the index finds the pair and the cosine similarity of their
    ``embedding``, in double precision, is at least ``min_cosine``. ``n_links`` counts the other
    directly linked rows, including duplicates. ``component_id`` is the smallest id in the connected
    component, and a row is kept if that is its own id. Rows with a null id are never linked, nor
    are vectors that are null, empty, all zeros, or contain a null or non-finite value. Shorter
    vectors are zero-padded. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    vector = col("embedding")
    is_valid = is_finite_vector(vector) & exists(vector, lambda value: value != 0)
    vectors_df = embeddings_df.select(
        col("vec_id").cast("bigint"),
        when(is_valid & col("vec_id").isNotNull(), vector).alias("vector"),
    )
    distinct_df = materialize_as_parquet(
        vectors_df.filter(col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    edges_df = materialize_as_parquet(
        _find_similarity_edges(distinct_df, min_cosine, settings)
    )
    clusters_df = (
        distinct_df.select(*_hash_embedding(), "node", "copies")
        .join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges_df), "node", "left")
        .withColumn("links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("links") > 0)
        .select(
            "digest",
            "digest_rest",
            "links",
            coalesce("component", "node").alias("first"),
        )
    )
    labeled_df = LookupTable(clusters_df, ["digest", "digest_rest"]).attach(
        vectors_df.select("vec_id", *_hash_embedding())
    )
    component_id = coalesce("first", "vec_id")
    return labeled_df.select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _hash_embedding() -> tuple[Column, Column]:
    """Hash a vector to a 128-bit join key, so results are joined back without shuffling vectors."""
    return xxhash64("vector").alias("digest"), xxhash64(lit(1), "vector").alias(
        "digest_rest"
    )


def _find_similarity_edges(
    distinct_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return ``(node, links, other)`` rows: a node, its partial link count and a connected node."""
    spark = distinct_df.sparkSession
    schema = "node bigint, links bigint, other bigint"
    num_vectors, max_dim = distinct_df.agg(count("*"), F.max(F.size("vector"))).first()
    if not num_vectors:
        return spark.createDataFrame([], schema)
    width = math.ceil(max_dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    quantizer, probes = _fit_index(
        distinct_df, num_vectors, width, min_cosine, settings
    )

    encoded_schema = (
        f"{distinct_df.schema.toDDL()}, lists array<int>, codes binary, error float"
    )
    encoded_df = materialize_as_parquet(
        distinct_df.mapInArrow(partial(_encode, quantizer, probes), encoded_schema)
    )
    rows_per_core = max(
        math.ceil(num_vectors / spark.sparkContext.defaultParallelism), 256
    )
    rows_per_shard = min(math.ceil(settings.shard_values / width), rows_per_core)
    members_df, queries_df = _assign_to_shards(
        encoded_df, len(quantizer.centres), rows_per_shard
    )

    rows_per_block = math.ceil(settings.block_values / width)
    block_counts_df = queries_df.groupBy("shard").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    block_lookup = LookupTable(block_counts_df, ["shard"])
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    members_df = block_lookup.attach(members_df).withColumn("block", block_ids)
    queries_df = block_lookup.attach(queries_df).withColumn(
        "block", pmod(xxhash64("vector"), "blocks")
    )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(quantizer, min_cosine, block, shard)

    # Both sides share a lineage, so re-alias one side's columns to avoid ambiguous references.
    queries_df = queries_df.toDF(*queries_df.columns)
    cogrouped = queries_df.groupBy("shard", "block").cogroup(
        members_df.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_cogroup, schema)


def _fit_index(
    distinct_df: DataFrame,
    num_vectors: int,
    width: int,
    min_cosine: float,
    settings: IndexSettings,
) -> tuple[Quantizer, ProbeSettings]:
    """Return a trained quantizer and the settings that determine which lists each vector probes."""
    max_train_rows = math.ceil(settings.max_sample_values / width)
    num_lists = max(1, min(math.isqrt(num_vectors), max_train_rows // 8))
    hash_ordered_df = distinct_df.orderBy(
        xxhash64(lit(settings.seed), "vector")
    ).select("vector")
    train_rows = min(40 * num_lists, max_train_rows)
    sample = hash_ordered_df.limit(train_rows + CALIBRATION_PAIRS).toArrow()["vector"]
    sample = normalize_rows(as_matrix(sample, width))
    rng = np.random.default_rng(settings.seed)
    quantizer = Quantizer.fit(sample[:train_rows], num_lists, rng)
    holdout = sample[train_rows:]
    if len(holdout) < _MIN_CALIBRATION_VECTORS:
        return quantizer, ProbeSettings(num_lists)
    return quantizer, quantizer.sufficient_probes(
        holdout, min_cosine, settings.recall, rng
    )


def _encode(
    quantizer: Quantizer, probes: ProbeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = normalize_rows(as_matrix(batch["vector"], quantizer.width))
        list_ids, probe_counts = quantizer.probed_lists(vectors, probes)
        offsets = sizes_to_offsets(probe_counts)
        codes, errors = quantizer.encode(vectors, list_ids[offsets[:-1]])
        row_offsets = np.arange(len(batch) + 1)
        new_columns = [
            to_list_array(list_ids, offsets),
            to_binary_array(codes.tobytes(), row_offsets * codes.shape[1]).cast(
                pa.binary()
            ),
            pa.array(errors),
        ]
        names = [*batch.schema.names, "lists", "codes", "error"]
        yield pa.record_batch([*batch.columns, *new_columns], names=names)


def _assign_to_shards(
    encoded_df: DataFrame, num_lists: int, rows_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to one shard as a member, and to its probed lists' shards as a query."""
    assigned_list = col("lists")[0]
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in encoded_df.groupBy(assigned_list).count().collect():
        sizes[list_id] = size
    offsets = from_json(lit(str(sizes_to_offsets(sizes).tolist())), "array<bigint>")

    def get_shard_id(position: Column) -> Column:
        return floor(position / rows_per_shard)

    def get_list_shards(list_id: Column) -> Column:
        first = offsets[list_id]
        last = offsets[list_id + 1] - 1
        shard_ids = sequence(get_shard_id(first), get_shard_id(last))
        return when(first <= last, shard_ids).otherwise(array())

    position = offsets[assigned_list] + pmod(
        xxhash64("node"), offsets[assigned_list + 1] - offsets[assigned_list]
    )
    probed_shards = explode(
        array_distinct(flatten(transform("lists", get_list_shards)))
    )
    queries_df = encoded_df.drop("codes", "error").withColumn("shard", probed_shards)
    return encoded_df.withColumn("shard", get_shard_id(position)), queries_df


class _VectorBatch:
    """The query vectors or shard members of one task, as NumPy arrays."""

    def __init__(self, table: pa.Table, width: int):
        self.nodes = table["node"].to_numpy()
        self.copies = table["copies"].to_numpy()
        self.vectors = as_matrix(table["vector"], width)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.links = np.zeros(len(table), np.int64)
        probed_lists = table["lists"].combine_chunks()
        list_ids = probed_lists.flatten().to_numpy().astype(np.int64)
        probe_counts = list_sizes(probed_lists)
        self.own_lists = list_ids[sizes_to_offsets(probe_counts)[:-1]]
        self._asked = np.sort(
            list_ids * len(table) + np.repeat(np.arange(len(table)), probe_counts)
        )

    def asking(self, list_id: int) -> np.ndarray:
        """Return the indices of the rows that probe the given list."""
        start, end = np.searchsorted(
            self._asked, np.array([list_id, list_id + 1]) * len(self.nodes)
        )
        return self._asked[start:end] % len(self.nodes)

    def asks(self, row_indices: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return a mask of whether each row probes the corresponding list in ``list_ids``."""
        keys = list_ids * len(self.nodes) + row_indices
        return self._asked.take(np.searchsorted(self._asked, keys), mode="clip") == keys


def _search_shard(
    quantizer: Quantizer, min_cosine: float, block: pa.Table, shard: pa.Table
) -> pa.Table:
    chunks = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        queries = _VectorBatch(block, quantizer.width)
        members = _VectorBatch(shard, quantizer.width)

        def count_and_yield_edges() -> Iterator[Edges]:
            for query_idx, member_idx in _find_similar_pairs(
                quantizer, min_cosine, queries, members, shard
            ):
                # If two vectors probe each other's lists, count only the smaller id's query.
                is_mutual = members.asks(member_idx, queries.own_lists[query_idx])
                should_count = ~is_mutual | (
                    queries.nodes[query_idx] < members.nodes[member_idx]
                )
                query_idx = query_idx[should_count]
                member_idx = member_idx[should_count]
                np.add.at(queries.links, query_idx, members.copies[member_idx])
                np.add.at(members.links, member_idx, queries.copies[query_idx])
                yield queries.nodes[query_idx], members.nodes[member_idx]

        nodes, roots = compute_spanning_edges(count_and_yield_edges())
        chunks.append(np.stack([nodes, np.zeros_like(nodes), roots]))
        for side in (queries, members):
            chunks.append(
                np.stack([side.nodes, side.links, side.nodes])[:, side.links > 0]
            )
    return pa.table(list(np.hstack(chunks)), names=["node", "links", "other"])


def _find_similar_pairs(
    quantizer: Quantizer,
    min_cosine: float,
    queries: _VectorBatch,
    members: _VectorBatch,
    shard: pa.Table,
) -> Iterator[Edges]:
    """Yield batches of (query, member) indices that share a list and meet the cosine threshold.

    A member is pruned by its PQ codes only if it is too distant even after allowing for its own
    quantization error, so pruning causes no false negatives.
    """
    codes = b"".join(to_python_list(shard["codes"].combine_chunks()))
    codes = np.frombuffer(codes, np.uint8).reshape(len(shard), -1)
    search_radii = math.sqrt(2 - 2 * min_cosine) + shard["error"].to_numpy()
    thresholds = np.square(search_radii) + _ROUNDING_TOLERANCE
    unit_queries = normalize_rows(queries.vectors)
    for list_id in np.unique(members.own_lists):
        list_members = np.flatnonzero(members.own_lists == list_id)
        list_queries = queries.asking(list_id)
        for query_batch in np.array_split(
            list_queries, len(list_queries) * len(list_members) // _PAIRS_PER_BATCH + 1
        ):
            distances = quantizer.squared_distances(
                unit_queries[query_batch], list_id, codes[list_members]
            )
            is_candidate = distances <= thresholds[list_members, None]
            member_idx = list_members[is_candidate.any(axis=1)]
            query_idx = query_batch[is_candidate.any(axis=0)]
            dot_products = members.vectors[member_idx] @ queries.vectors[query_idx].T
            cosines = dot_products / np.outer(
                members.norms[member_idx], queries.norms[query_idx]
            )
            rows, columns = np.nonzero(cosines >= min_cosine)
            yield query_idx[columns], member_idx[rows]
