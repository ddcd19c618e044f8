"""Near-duplicate document detection using SimHash and sharded BK-trees.

Fingerprints are deduplicated first, so exact copies share one node. Two fingerprints within Hamming
distance ``r`` differ in at most ``r`` bit blocks. Each combination of matching blocks therefore
partitions the fingerprints into cells, and only each cell's own tree needs to be searched.
Oversized cells are split across several trees. The search is exact at any scale.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from siftline.errors import require_at_least_one
from siftline.llm.arrays import to_list_array, expand_ranges
from siftline.llm.bk_trees import BITS, Forest
from siftline.llm.components import connected_components, compute_spanning_edges
from siftline.llm.corpus import DOCUMENT_KEY, document_key, join_annotations
from siftline.llm.words import Words, map_text_slices
from siftline.operators.joins import LookupTable
from siftline.workspace import materialize_as_parquet, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

TREE_NODES = 2048
SHARD_NODES = 32_768
MAX_BROADCAST_BYTES = 10 * 1024 * 1024

_FOREST_COLUMNS = (*Forest._fields, "doc_ids")
_MAX_CELLS_PER_FINGERPRINT = 70


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash fingerprint as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, including
    duplicates. Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than a
    shingle counts as one shingle; a null text or one without words has fingerprint 0.
    """
    require_at_least_one(shingle_words=shingle_words)
    return map_text_slices(
        partial(_compute_fingerprints, shingle_words), "bigint", text
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``text_crc32``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts are
    clustered like any others. Duplicate rows are preserved. Rows with a null id are not clustered
    and get a null ``component_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    ``tree_nodes`` controls tree size and does not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_as_parquet(
        documents.select(*document_key(), fingerprint)
    )
    has_id = col("doc_id").isNotNull()
    nodes = materialize_as_parquet(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    components = connected_components(
        _find_near_duplicate_edges(nodes, max_distance, tree_nodes)
    )
    duplicate_clusters = (
        nodes.join(components, "node", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select("fingerprint", coalesce("component", "node").alias("component"))
    )
    component_id = when(has_id, coalesce("component", "doc_id")).alias("component_id")
    clustered = LookupTable(duplicate_clusters, ["fingerprint"]).attach(fingerprints)
    return clustered.select(*DOCUMENT_KEY, "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_simhash`` cluster.

    If that document has duplicate rows, one is kept. All rows with a null id are kept, and all
    columns are preserved.
    """
    duplicate_keys = (
        cluster_by_simhash(documents, shingle_words, max_distance)
        .filter(col("doc_id").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(count_if(col("doc_id") == col("component_id")).alias("leading_rows"))
        .filter(col("leading_rows") != 1)
    )
    duplicate_keys = materialize_as_parquet(duplicate_keys)
    annotated = join_annotations(documents, duplicate_keys)
    deduplicated = annotated.filter(col("leading_rows").isNull())
    is_repeated = col("leading_rows") > 1
    if not duplicate_keys.filter(is_repeated).isEmpty():
        deduplicated = deduplicated.unionByName(
            annotated.filter(is_repeated).dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("document.*")


def build_cell_masks(
    num_fingerprints: int, max_distance: int, cell_size: int
) -> list[int]:
    """Return signed bit masks such that any near-duplicate pair is equal under at least one.

    Larger inputs get more and wider masks, to keep a typical cell within ``cell_size``.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > cell_size * 2 ** (BITS * (num_blocks - max_distance) / num_blocks)
        and num_blocks < BITS
        and math.comb(num_blocks + 1, max_distance) <= _MAX_CELLS_PER_FINGERPRINT
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, lower=True)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_indices, starts = expand_ranges(words.bounds[:-1], shingle_counts)
    digests = map(
        xxhash.xxh64_intdigest,
        words.runs(starts, shingle_lengths[text_indices]),
        repeat(HASH_SEED),
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # Deriving bit counts from byte histograms takes an eighth of the work of counting each bit.
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ bits
        for byte in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all near-duplicate pairs."""
    num_nodes = nodes.count()
    masks = build_cell_masks(num_nodes, max_distance, max(tree_nodes // 4, 1))
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    num_shards = max(
        4 * num_partitions, math.ceil(num_nodes * len(masks) / SHARD_NODES)
    )

    cells = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    entries = nodes.select(
        "node", "fingerprint", explode(F.array(*cells)).alias("cell")
    )
    split_counts = entries.groupBy("cell").agg(
        ceil(count("*") / tree_nodes).alias("pieces")
    )
    entries = (
        LookupTable(split_counts.filter(col("pieces") > 1), ["cell"])
        .attach(entries)
        .fillna({"pieces": 1})
        .withColumn("piece", pmod(xxhash64("fingerprint"), "pieces"))
    )

    def route_to_trees(df: DataFrame, step: Column) -> DataFrame:
        tree = xxhash64("cell", (col("piece") + step) % col("pieces"))
        shard = pmod(tree, lit(num_shards))
        return df.select(
            shard.alias("shard"), "piece", tree.alias("tree"), "fingerprint", "node"
        )

    schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in _FOREST_COLUMNS)]
    )
    forests = (
        route_to_trees(entries, lit(0))
        .groupBy("shard")
        .applyInArrow(_build_shard_index, schema)
    )
    # The size estimate is an upper bound: each forest column has at most one value per node.
    can_broadcast = (
        num_nodes * len(masks) * 8 * len(_FOREST_COLUMNS) <= MAX_BROADCAST_BYTES
    )
    forests = broadcast(forests) if can_broadcast else forests.hint("merge")

    # Each piece of an oversized cell probes itself and the next half of the pieces, covering all pairs.
    steps = explode(sequence(lit(0), floor(col("pieces") / 2)))
    probes = (
        route_to_trees(entries.withColumn("step", steps), col("step"))
        .groupBy("shard", "piece")
        .agg(collect_list(struct("tree", "fingerprint", "node")).alias("probes"))
    )
    search = partial(_search_shards, max_distance)
    return probes.join(forests, "shard").mapInArrow(search, "node bigint, other bigint")


def _build_shard_index(entries: pa.Table) -> pa.Table:
    forest = Forest.grow(entries["tree"].to_numpy(), entries["fingerprint"].to_numpy())
    arrays = [
        to_list_array(array, [0, len(array)])
        for array in (*forest, entries["node"].to_numpy())
    ]
    return pa.table([entries["shard"][:1], *arrays], names=["shard", *_FOREST_COLUMNS])


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            *arrays, doc_ids = (
                batch[name][row].values.to_numpy() for name in _FOREST_COLUMNS
            )
            trees, fingerprints, probe_ids = (
                field.to_numpy() for field in batch["probes"][row].values.flatten()
            )
            hits = Forest(*arrays).search(trees, fingerprints, radius)
            edges = compute_spanning_edges(
                (probe_ids[probe], doc_ids[node]) for probe, node in hits
            )
            yield pa.record_batch(list(edges), names=["node", "other"])
