"""Queries that run the corpus operators on the full stored tables and return comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    sort_array,
    trim,
)

from siftline.llm import byte_bpe
from siftline.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    document_key,
    load_documents,
    text_bytes,
    get_tokenizer_path,
)
from siftline.llm.embedding_dedup import cluster_embeddings
from siftline.llm.licenses import scan_licenses
from siftline.llm.max_score import quantize_to_terms, top_k_search
from siftline.llm.packing import pack_documents
from siftline.llm.sharding import assign_shards, uniform_shard_weights, rendezvous_shard
from siftline.llm.simhash import cluster_by_simhash
from siftline.llm.substring_dedup import remove_repeated_passages
from siftline.llm.token_counts import count_tokens
from siftline.llm.toxicity import ToxicitySettings, screen_toxicity
from siftline.workspace import materialize_as_parquet

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORED_VOCABULARY = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

NUM_SHARDS = 8
# Phrases whose occurrences the license report counts, in addition to listing all matched labels.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its cluster."""
    clusters = cluster_by_simhash(load_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(EMBEDDINGS.load(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset when packed into 4,096-token sequences."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        load_documents(spark, data_dir), tokenizer_path, keep_ids=False
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best segmentation under the scored vocabulary."""
    vocabulary_path = get_tokenizer_path(SCORED_VOCABULARY, tokenizer_dir)
    return count_tokens(load_documents(spark, data_dir), vocabulary_path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth."""
    size = (length(text_bytes()).cast("bigint") + 1).alias("size")
    manifest = materialize_as_parquet(
        DOCUMENTS.load(spark, data_dir).select(*document_key(), size)
    )
    shard_after_resize = rendezvous_shard(
        col("record.doc_id"), uniform_shard_weights(NUM_SHARDS + 1)
    )
    return assign_shards(manifest, "doc_id", uniform_shard_weights(NUM_SHARDS)).select(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of both results."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    ids = col("ids")
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(max(ranks.values()) + 1)
    ]
    return byte_bpe.encode(load_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        sha2(byte_bpe.concatenate_pieces(ids, id_bytes), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by quantized inner product for each vector id divisible by 50."""
    vectors = EMBEDDINGS.load(spark, data_dir).select(
        col("vec_id").alias("id"),
        quantize_to_terms(col("embedding"), 256).alias("terms"),
    )
    hits = top_k_search(vectors.filter(col("id") % 50 == 0), vectors, k=5)
    return hits.withColumnRenamed("id", "vec_id")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out for classifier evaluation."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that are not held out."""
    return LABELS.load(spark, data_dir).filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    ``predicted`` uses the default threshold, while ``rejected`` uses the per-language threshold.
    """
    settings = ToxicitySettings()
    documents = load_documents(spark, data_dir)
    labels = load_training_labels(spark, data_dir)
    return screen_toxicity(documents, labels, settings).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= settings.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and summarize each remaining text."""
    normalized_text = regexp_replace(
        coalesce("kept_text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    documents = load_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest score, and base phrase count and positions."""
    scanned = scan_licenses(load_documents(spark, data_dir))
    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_PHRASES)
    )

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
