"""Small test corpora. All texts and vectors are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  Words",
    " it's THEY'LL  we've\n\n1234 5.6  \n ",
    "Ünïcode ÉÈ e\u0301 \u0301x ΟΔΟΣ İ 漢字テスト 👩\u200d👩\u200d👧 𝔘𝔫",
    "x \u00a0nbsp\u2003em\u2028 \u00a0  x",
    "nul\x00byte \x1c\x1f\x85 <|endoftext|> <s> ▁mark \ufeff\ufffd",
    "a" * 3001 + " " * 700 + "=-" * 400 + " " + "ab" * 255,
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "record",
    "item",
    "row",
    "text_crc32",
    "fingerprint",
    "component_id",
    "score",
    "spans",
    "shard",
    "slot",
    "place",
    "key",
    "node",
    "ids",
    "n_words",
    "unwanted",
    "vector",
    "_salt",
    "_id",
    "_right_doc_id",
    "odd.name",
)


def generate_words(num_words, seed, vocab_size=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(num_words)]


def generate_text(num_words, seed, vocab_size=50_000):
    return " ".join(generate_words(num_words, seed, vocab_size))


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, "long")]))
    return [
        *rows,
        rows[5],
        (4, "another text"),
        (None, "no id"),
        (None, None),
        (-(2**62), "low"),
    ]


def create_test_df(spark, rows, schema, num_partitions=3):
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def documents(spark, rows, num_partitions=3):
    return create_test_df(
        spark,
        rows,
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
        num_partitions,
    )


def tokenize_words(text):
    return WORD_PATTERN.findall(text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
