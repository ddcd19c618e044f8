import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from siftline.llm import queries, simhash
from siftline.llm.bk_trees import Forest
from siftline.llm.components import connected_components
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    ASCII_LOWER,
    documents,
    generate_text,
    make_edge_case_rows,
    find_connected_components,
    tokenize_words,
)


def reference_simhash(text):
    words = tokenize_words((text or "").translate(ASCII_LOWER))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    """Cluster (id, fingerprint) rows by brute force; map each fingerprint to its cluster's min id."""
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a[1] ^ b[1]) % 2**64).bit_count() <= radius]
    return {
        value: root[0]
        for (_, value), root in find_connected_components(fingerprints, edges).items()
    }


def generate_clustered_fingerprints(count, num_clusters, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(count)
    )
    return np.array(
        [rng.choice(centres) ^ mask for mask in flip_masks], np.uint64
    ).view(np.int64)


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in sample_texts]
    component_ids = reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]
    assert len(set(component_ids.values())) < len(component_ids) < len(fingerprints)
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_dir).collect(), expected
    )


def test_edge_case_clusters_match_brute_force(spark):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in make_edge_case_rows()
    ]
    component_ids = reference_components(
        [row for row in fingerprints if row[0] is not None]
    )
    expected = [
        (n, value, None if n is None else component_ids[value])
        for n, value in fingerprints
    ]
    actual = simhash.cluster_by_simhash(
        documents(spark, make_edge_case_rows())
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )


@pytest.mark.parametrize(("tree_nodes", "broadcast_bytes"), [(2048, 10**7), (16, 0)])
def test_skewed_cells_cluster_correctly_with_and_without_broadcast(
    spark, monkeypatch, tree_nodes, broadcast_bytes
):
    values = [
        *generate_clustered_fingerprints(300, 1, "hot"),
        *generate_clustered_fingerprints(600, 150, "rest"),
    ]
    fingerprints = list(enumerate(map(int, values)))
    monkeypatch.setattr(simhash, "simhash", lambda text, _: text.cast("bigint"))
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = documents(spark, [(doc_id, str(value)) for doc_id, value in fingerprints])
    clusters_df = simhash.cluster_by_simhash(docs_df, tree_nodes=tree_nodes).select(
        "doc_id", "component_id"
    )
    component_ids = reference_components(fingerprints)
    assert collect_tuples(clusters_df) == [
        (doc_id, component_ids[value]) for doc_id, value in fingerprints
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(3000, 1)
    other_text = generate_text(3000, 2)
    rows = [
        (3, text),
        (3, text),
        (5, text.upper()),
        (7, f"{text} end"),
        (9, other_text),
        (None, text),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    expected_df = documents(spark, [(3, text), (9, other_text), (None, text)])
    assert deduped_df.columns == expected_df.columns
    assert collect_tuples(deduped_df) == collect_tuples(expected_df)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("radius", [0, 2, 4, 9])
def test_forest_search_matches_brute_force_per_tree(radius):
    values = np.unique(generate_clustered_fingerprints(700, 20, radius))
    tree_ids = np.arange(len(values)) % 3
    query_tree_ids = np.arange(len(values)) % 4
    matches = Forest.grow(tree_ids, values).search(query_tree_ids, values, radius)
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    expected = np.nonzero((distances <= radius) & (query_tree_ids[:, None] == tree_ids))
    assert sorted(pair for batch in matches for pair in zip(*batch)) == list(
        zip(*expected)
    )


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**6, 5), (10**8, 15), (5 * 10**10, 35)]
)
def test_any_four_bits_are_excluded_by_at_least_one_cell_mask(fingerprints, masks):
    cell_masks = simhash.build_cell_masks(fingerprints, 4, 512)
    flip_masks = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], 4)], "u8"
    )
    assert len(cell_masks) == masks
    assert np.any(
        [flip_masks.view(np.int64) & mask == 0 for mask in cell_masks], axis=0
    ).all()


@pytest.mark.parametrize("max_links_in_task", [10**6, 20])
def test_connected_components_on_path_and_star_graphs(spark, max_links_in_task):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[150:300]),
    ]
    edges += [*zip(nodes[300::2], nodes[301::2]), *edges[:5]]
    edges_df = spark.createDataFrame([*edges, (None, 1)], "node bigint, other bigint")
    actual_df = connected_components(
        edges_df.withColumn("component", lit(0)), max_links_in_task
    )
    expected = find_connected_components(nodes, edges).items()
    assert collect_tuples(actual_df) == sorted(
        (node, root) for node, root in expected if node != root
    )
