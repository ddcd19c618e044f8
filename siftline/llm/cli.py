"""Apply one corpus operator to a Parquet table and write the result to a new directory."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from siftline.llm import (
    byte_bpe,
    embedding_dedup,
    licenses,
    max_score,
    packing,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from siftline.session import build_session


def drop_toxic(rows: DataFrame, args: Namespace) -> DataFrame:
    """Train a toxicity classifier on the labels and filter out toxic documents."""
    return toxicity.drop_toxic(rows, rows.sparkSession.read.parquet(args.labels))


def drop_near_duplicates(rows: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(rows, args.shingle_words, args.max_distance)


def cut_repeats(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return substring_dedup.without_repeated_passages(rows, args.window_words)


def scan_licenses(rows: DataFrame, args: Namespace) -> DataFrame:
    """List the license notices in each document."""
    return licenses.scan_licenses(rows, min_score=args.min_score)


def count_tokens(rows: DataFrame, args: Namespace) -> DataFrame:
    """Count the tokens in each document using a unigram vocabulary."""
    return token_counts.count_tokens(rows, args.model)


def encode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return byte_bpe.encode(rows, byte_bpe.read_ranks(args.ranks))


def pack(rows: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    capacity = packing.Capacity(args.tokens, args.documents, args.attention)
    return packing.pack_documents(rows, args.tokenizer, capacity, args.end_id)


def shard(rows: DataFrame, args: Namespace) -> None:
    """Partition the records into weighted shards by a stable key."""
    sharding.write_shards(rows, args.key, dict(enumerate(args.weights)), args.output)


def group_embeddings(rows: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    return embedding_dedup.cluster_embeddings(rows, args.min_cosine)


def search(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k rows by inner product for each query."""
    queries_df = rows.sparkSession.read.parquet(args.queries)
    return max_score.top_k_search(queries_df, rows, args.top_k, args.exclude_own_id)


_OPTIONS = {
    drop_toxic: {
        "--labels": {"required": True, "help": "Parquet table of doc_id and toxic"}
    },
    drop_near_duplicates: {
        "--shingle-words": {"type": int, "default": simhash.SHINGLE_WORDS},
        "--max-distance": {
            "type": int,
            "default": simhash.MAX_DISTANCE,
            "help": "in bits",
        },
    },
    cut_repeats: {
        "--window-words": {"type": int, "default": substring_dedup.WINDOW_WORDS}
    },
    scan_licenses: {"--min-score": {"type": float, "default": licenses.MIN_SCORE}},
    count_tokens: {"--model": {"required": True, "help": "SentencePiece model file"}},
    encode: {"--ranks": {"required": True, "help": "rank file in the tiktoken format"}},
    pack: {
        "--tokenizer": {
            "required": True,
            "help": "JSON file of the tokenizers library",
        },
        "--tokens": {
            "type": int,
            "default": packing.Capacity.tokens,
            "help": "per sequence",
        },
        "--documents": {"type": int, "help": "most pieces per sequence"},
        "--attention": {
            "type": int,
            "help": "largest sum of squared lengths per sequence",
        },
        "--end-id": {"type": int, "default": packing.END_OF_DOCUMENT_ID},
    },
    shard: {
        "--key": {"default": "doc_id"},
        "--weights": {
            "type": float,
            "nargs": "+",
            "required": True,
            "help": "one per shard",
        },
    },
    group_embeddings: {
        "--min-cosine": {"type": float, "default": embedding_dedup.MIN_COSINE}
    },
    search: {
        "--queries": {
            "required": True,
            "help": "Parquet table of id and terms, like the input",
        },
        "--top-k": {"type": int, "default": 10},
        "--exclude-own-id": {"action": "store_true"},
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser(prog="siftline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _OPTIONS.items():
        name = job.__name__.replace("_", "-")
        subcommand = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        subcommand.add_argument("input", help="Parquet table to read")
        subcommand.add_argument(
            "output", help="folder for the result, which must not exist"
        )
        for option, kwargs in options.items():
            subcommand.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator and return the exit code: 0 on success, 1 for invalid input or settings."""
    args = build_parser().parse_args(argv)
    try:
        result_df = args.job(build_session().read.parquet(args.input), args)
        if result_df is not None:
            result_df.write.parquet(args.output)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"siftline.llm: {error}", file=sys.stderr)
        return 1
    return 0
