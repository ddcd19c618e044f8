"""Corpus table definitions and helpers for joining annotations back to their documents."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    crc32,
    floor,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from siftline.operators.evaluation import ensure_parallelism
from siftline.operators.joins import LookupTable
from siftline.sources.tables import Table
from siftline.workspace import checkpoint

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# The checksum distinguishes different texts even when their id is null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_crc32")

# The Bloom filter uses at most this many of Spark's 4 KB bitmaps, or 32 MB in total.
MAX_SIEVE_BITMAPS = 8192

_BITMAP_BITS = 32_768
_BLOOM_BITS_PER_KEY = 64


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, partitioned across all cores even if the input is one small file."""
    return ensure_parallelism(DOCUMENTS.load(spark, data_dir), "doc_id")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions for a documents table."""
    return [col("doc_id").cast("bigint"), crc32(text_bytes()).alias("text_crc32")]


def join_annotations(documents: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join the documents with annotations that have at most one row per ``DOCUMENT_KEY``.

    The original row is returned in the ``document`` struct to avoid column name collisions. No text
    is shuffled if the measured size of the annotations allows a broadcast. Otherwise a Bloom filter
    lets documents that definitely have no annotation bypass the join. The filter is skipped when
    the annotations outnumber its bits.
    """
    keyed_df = documents.select(*document_key(), struct("*").alias("document"))
    lookup = LookupTable(annotations_df, DOCUMENT_KEY)
    if lookup.fits_broadcast or lookup.row_count > MAX_SIEVE_BITMAPS * _BITMAP_BITS:
        return lookup.attach(keyed_df)
    candidates_df, unmatched_df = _split_by_bloom_filter(keyed_df, lookup)
    return lookup.attach(candidates_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose ``DOCUMENT_KEY`` is not in ``excluded_df``."""
    flags_df = excluded_df.select(*DOCUMENT_KEY, lit(True).alias("unwanted")).distinct()
    return (
        join_annotations(documents, flags_df)
        .filter(col("unwanted").isNull())
        .select("document.*")
    )


def _split_by_bloom_filter(
    keyed_df: DataFrame, lookup: LookupTable
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a single-hash Bloom filter."""
    required_bitmaps = math.ceil(lookup.row_count * _BLOOM_BITS_PER_KEY / _BITMAP_BITS)
    position = pmod(
        xxhash64(*DOCUMENT_KEY),
        lit(min(required_bitmaps, MAX_SIEVE_BITMAPS) * _BITMAP_BITS),
    )
    bitmap_index = floor(position / _BITMAP_BITS)
    bit_offset = position % _BITMAP_BITS
    bitmaps_df = checkpoint(
        lookup.table.select(bitmap_index.alias("number"), bit_offset.alias("bit"))
        .repartition("number")
        .groupBy("number")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    byte = conv(F.hex(substring("bitmap", floor(bit_offset / 8) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = bit_get(byte, bit_offset % 8).eqNullSafe(1)
    joined_df = keyed_df.join(
        broadcast(bitmaps_df), bitmap_index == col("number"), "left"
    )
    return joined_df.filter(is_set).select(keyed_df.columns), joined_df.filter(
        ~is_set
    ).select(keyed_df.columns)
