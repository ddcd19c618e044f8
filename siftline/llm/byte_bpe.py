"""Byte-level BPE as Spark expressions, applying ranked merges to the bytes of distinct words.

No text is shuffled. Each task groups its documents into blocks, deduplicates the words in each
block, encodes them, and assembles each document's token ids from the results. The most frequent
words are encoded once up front and cached in a dictionary of bounded size.
"""

import base64
import heapq
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from siftline.llm.arrays import (
    to_list_array,
    to_python_list,
    list_sizes,
    sizes_to_offsets,
    slices_by_size,
)
from siftline.operators.evaluation import let

# Pre-tokenization regex for the common byte-level rank files. The most frequent alternative comes
# first for speed. Matches are unaffected, since letters and contractions start differently.
SPLIT_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The fold is quadratic in word length. Longer words are merged with a heap.
MAX_FOLDED_BYTES = 512
BLOCK_WORDS = 4_000_000

# The dictionary caches the most frequent short words in a sample. It affects speed, not results.
SAMPLE_DOCUMENTS = 25_000
DICTIONARY_WORDS = 750_000
DICTIONARY_WORD_BYTES = 24

Ranks = Mapping[bytes, int]

# An id pair is packed into one integer, left id in the low bits. The max id marks word boundaries.
_ID_BITS = 24
_BOUNDARY_ID = 2**_ID_BITS - 1
_UNRANKED = 2 ** (2 * _ID_BITS)

# Unicode has letters and numbers only in its first four planes, and none among the surrogates.
_CODE_POINT_RANGES = ((0, 0xD800), (0xE000, 0x40000))

_PAIRS_PER_BUCKET = 4
_DICTIONARY_TASKS = 12
_DICTIONARY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_BLOCK_SCHEMA = (
    "documents array<struct<doc_id: bigint, places: array<int>>>, "
    "words array<array<bigint>>, known_ids array<array<int>>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its id."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file]
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


def encode(
    documents: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full ``text`` of each row and return ``doc_id`` and the token ``ids``.

    Each match of ``pattern`` is a word. A word in the vocabulary becomes a single token. Otherwise,
    the lowest-ranked adjacent pair is merged, leftmost first on ties, until no pair has a rank.
    There are no special tokens. Null or empty text yields no tokens, null and duplicate ``doc_id``
    values pass through, and other columns are ignored.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _BOUNDARY_ID
    ):
        raise ValueError(
            f"a vocabulary must rank each of the 256 bytes, and stay below {_BOUNDARY_ID}"
        )
    words = regexp_extract_all(
        coalesce("text", lit("")), lit(_to_jvm_regex(pattern)), 0
    )
    words_df = documents.select(col("doc_id").cast("bigint"), words.alias("words"))
    ranks, fold = dict(ranks), _word_encoder(ranks)
    dictionary = _DICTIONARY_SCHEMA.empty_table()
    if (doc_count := documents.count()) > 2 * SAMPLE_DOCUMENTS:
        sample_df = documents.select("text").sample(
            SAMPLE_DOCUMENTS / doc_count, seed=0
        )
        dictionary = _build_word_dictionary(
            sample_df.select(explode(words).alias("word")), ranks, fold
        )
    blocks_df = words_df.mapInArrow(
        partial(_batches_to_blocks, ranks, dictionary), _BLOCK_SCHEMA
    )
    encoded_words = zip_with(
        "known_ids", "words", lambda ids, word: coalesce(ids, fold(word))
    )

    def assemble_documents(ids_by_word: Column) -> Column:
        def encode_document(document: Column) -> Column:
            ids = flatten(
                transform(document["places"], lambda index: ids_by_word[index])
            )
            return struct(document["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("documents", encode_document)

    return blocks_df.select(inline(let(encoded_words, assemble_documents)))


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes, returning null for a null array.

    Null and out-of-vocabulary ids are skipped.
    """
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return concatenate_pieces(ids, pieces)


def concatenate_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Look up each id in a literal array of binary pieces and concatenate the results."""
    pieces_json = json.dumps([base64.b64encode(piece).decode() for piece in pieces])
    # array_join only accepts strings, but casting between string and binary preserves the bytes.
    lookup = from_json(lit(pieces_json), "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token_id: get(lookup, token_id)), "").cast(
        "binary"
    )


@cache
def _to_jvm_regex(pattern: str) -> str:
    """Extend the letter and number classes with code points known to Arrow but not yet the JVM."""
    code_points = np.concatenate(
        [np.arange(*bounds, dtype=np.uint32) for bounds in _CODE_POINT_RANGES]
    )
    characters = pa.array(code_points.view("U1"))
    for category, is_member in (
        (r"\p{L}", pc.utf8_is_alpha),
        (r"\p{N}", pc.utf8_is_numeric),
    ):
        members = code_points[is_member(characters).to_numpy(zero_copy_only=False)]
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        # Only characters that the JVM treats as unassigned are checked against the long range list.
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"


def _word_encoder(ranks: Ranks) -> Callable[[Column], Column]:
    """Build a fold that applies the BPE merges to a word, given as its adjacent byte pairs.

    The accumulator holds one integer per piece: the rank of merging it with the next piece in the
    high bits, and its own id in the low bits. The minimum is therefore the next merge, and its rank
    is the id of the merged piece.
    """
    byte_merges, multibyte_merges = {}, {}
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            left = ranks.get(token[:split_at])
            right = ranks.get(token[split_at:])
            if left is not None and right is not None:
                merges = byte_merges if len(token) == 2 else multibyte_merges
                merges[right << _ID_BITS | left] = rank << _ID_BITS | left
    rank_byte_pair = _build_rank_lookup(byte_merges)
    rank_multibyte_pair = _build_rank_lookup(multibyte_merges)

    def merge_pair(pieces: Column, best: Column) -> Column:
        def merge_at(right_index: Column) -> Column:
            next_piece = coalesce(get(pieces, right_index + 1), lit(_BOUNDARY_ID))
            new_pairs = array(
                best.bitwiseAND(~_BOUNDARY_ID).bitwiseOR(
                    pieces[right_index - 2].bitwiseAND(_BOUNDARY_ID)
                ),
                shiftleft(next_piece.bitwiseAND(_BOUNDARY_ID), _ID_BITS)
                + shiftright(best, _ID_BITS),
            )
            return concat(
                F.slice(pieces, 1, right_index - 2),
                transform(new_pairs, rank_multibyte_pair),
                F.slice(pieces, right_index + 2, MAX_FOLDED_BYTES),
            )

        merged = let(array_position(pieces, best).cast("int"), merge_at)
        return when(best < _UNRANKED, merged).otherwise(pieces)

    def merge_best_pair(pieces: Column, _: Column) -> Column:
        return let(array_min(pieces), lambda best: merge_pair(pieces, best))

    def extract_ids(pieces: Column) -> Column:
        word_pieces = F.slice(pieces, 2, size(pieces))
        return transform(
            word_pieces, lambda piece: piece.bitwiseAND(_BOUNDARY_ID).cast("int")
        )

    def fold_merges(pairs: Column) -> Column:
        max_merges = when(
            size(pairs) <= MAX_FOLDED_BYTES + 1, size(pairs) - 2
        ).otherwise(0)
        steps = array_repeat(lit(0), max_merges)
        return aggregate(
            steps, transform(pairs, rank_byte_pair), merge_best_pair, extract_ids
        )

    return fold_merges


def _build_rank_lookup(merges: Mapping[int, int]) -> Callable[[Column], Column]:
    """Build a function that looks up a pair in a literal map and flags missing pairs as unranked.

    Spark map lookups are linear scans, so the literal is hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(merges) // _PAIRS_PER_BUCKET | 1)]
    for pair, packed_rank in merges.items():
        buckets[pair % len(buckets)][pair] = packed_rank
    buckets_json = lit(json.dumps(buckets, separators=(",", ":")))
    lookup = from_json(buckets_json, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )
    return lambda pair: coalesce(
        lookup[pair % len(buckets)][pair], pair.bitwiseOR(_UNRANKED)
    )


def _build_word_dictionary(
    words_df: DataFrame, ranks: Ranks, fold: Callable[[Column], Column]
) -> pa.Table:
    """Return the most frequent short words with their token ids."""

    def add_pairs_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("pairs", _adjacent_pairs(batch["word"], ranks))

    return (
        words_df.filter(octet_length("word") <= DICTIONARY_WORD_BYTES)
        .groupBy("word")
        .count()
        .orderBy(desc("count"))
        .limit(DICTIONARY_WORDS)
        .select("word")
        .repartition(_DICTIONARY_TASKS, "word")
        .mapInArrow(add_pairs_column, "word string, pairs array<bigint>")
        .select("word", fold(col("pairs")).alias("ids"))
        .toArrow()
        .cast(_DICTIONARY_SCHEMA)
        .combine_chunks()
    )


def _batches_to_blocks(
    ranks: Ranks, dictionary: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch of documents into blocks of similar size and yield one row per block."""
    for batch in batches:
        word_counts = list_sizes(batch["words"])
        num_blocks = word_counts.sum() // BLOCK_WORDS + 1
        for block_slice in slices_by_size(
            word_counts, word_counts.sum() // num_blocks + 1
        ):
            yield _build_block(batch[block_slice], ranks, dictionary)


def _build_block(
    batch: pa.RecordBatch, ranks: Ranks, dictionary: pa.Table
) -> pa.RecordBatch:
    words = batch["words"].flatten().dictionary_encode()
    word_indices = to_list_array(
        words.indices, sizes_to_offsets(list_sizes(batch["words"]))
    )
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], word_indices], ["doc_id", "places"]
    )
    dictionary_indices = pc.index_in(words.dictionary, dictionary["word"])
    pairs = _adjacent_pairs(
        pc.if_else(dictionary_indices.is_null(), words.dictionary, ""), ranks
    )
    cached_ids = dictionary["ids"].combine_chunks().take(dictionary_indices)
    columns = [
        to_list_array(values, [0, len(values)])
        for values in (documents, pairs, cached_ids)
    ]
    return pa.record_batch(columns, names=["documents", "words", "known_ids"])


def _adjacent_pairs(texts: pa.Array, ranks: Ranks) -> pa.ListArray:
    """Convert each word to byte ids between two boundary markers and pack the adjacent pairs.

    Words that are in the vocabulary, or too long for the fold, use their final token ids instead.
    """
    words = to_python_list(texts.cast(pa.binary()))
    pre_encoded = {
        index: [ranks[word]] if word in ranks else _encode_long_word(word, ranks)
        for index, word in enumerate(words)
        if word in ranks or len(word) > MAX_FOLDED_BYTES
    }
    for index, ids in pre_encoded.items():
        words[index] = bytes(len(ids))
    offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    flat_ids = byte_ids[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
    flat_ids[offsets] = _BOUNDARY_ID
    for index, ids in pre_encoded.items():
        flat_ids[offsets[index] + 1 : offsets[index + 1]] = ids
    pairs = np.left_shift(flat_ids[1:], _ID_BITS, dtype=np.int64)
    pairs |= flat_ids[:-1]
    return to_list_array(pairs, offsets)


def _encode_long_word(word: bytes, ranks: Ranks) -> list[int]:
    """Apply the same merges as ``_word_encoder``, using a min-heap to select the next one."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(word):
            start = start_by_end[middle]
            end = end_by_start[middle]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for middle in range(len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start[middle] == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
