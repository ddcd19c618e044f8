"""Best-fit vector bin packing of document pieces into training sequences.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are packed longest first. Among the sequences where a piece fits all three
limits, it is assigned to the one left with the smallest weighted norm of residual capacities.

Pieces are sorted by length and distributed round-robin into groups, so every group has a similar
length distribution and a bounded size. Groups are packed independently using only the lengths;
token ids are shuffled once, when the assignments are joined back.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    desc,
    monotonically_increasing_id,
    struct,
)

from siftline.errors import DataError, require_at_least_one
from siftline.llm.tokenizing import split_into_pieces
from siftline.operators.ranking import with_global_row_number
from siftline.workspace import materialize_as_parquet

END_OF_DOCUMENT_ID = 1
GROUP_PIECES = 8192


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits and the weight of each normalized residual in best-fit selection.

    If unset, the document and attention limits default to the maximum the token limit allows. They
    then affect which sequence is selected, but never force a new one to be opened.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        require_at_least_one(
            **dict(zip(("tokens", "documents", "attention"), self.limits))
        )

    @property
    def limits(self) -> tuple[int, int, int]:
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: Capacity = Capacity(),
    end_id: int = END_OF_DOCUMENT_ID,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, split only those too long for one sequence, and pack the pieces.

    Returns the output of ``split_into_pieces`` plus ``ids_crc32``, ``sequence_id`` and ``offset``.
    See that function for edge case handling. If ``keep_ids`` is false, only the packing plan is
    returned and no tokens are stored or shuffled.
    """
    pieces = split_into_pieces(
        documents, tokenizer_path, capacity.longest_piece, end_id
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Every row, including duplicates, gets its own position, and each sequence is filled contiguously
    from offset 0. Pieces of equal length are ordered by ``doc_id`` and ``piece``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Raises
    ``DataError`` if a length is null, less than 1 or too long for an empty sequence.
    """
    require_at_least_one(group_pieces=group_pieces)
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize_as_parquet(
        pieces.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("item")
        )
    )
    lengths = materialized.select("row", "item.doc_id", "item.piece", "item.length")
    has_valid_length = col("length").between(1, capacity.longest_piece)
    num_pieces, num_valid = lengths.agg(count("*"), count_if(has_valid_length)).first()
    if num_valid < num_pieces:
        raise DataError(
            f"{num_pieces - num_valid} pieces are not 1 to {capacity.longest_piece} long"
        )

    num_groups = max(1, math.ceil(num_pieces / group_pieces))
    assignments = (
        with_global_row_number(lengths, [desc("length"), "doc_id", "piece"])
        .select((col("place") % num_groups).alias("group"), "place", "row", "length")
        .groupBy("group")
        .applyInArrow(
            _make_group_packer(capacity, num_groups),
            "row bigint, sequence_id bigint, offset bigint",
        )
    )
    return materialized.join(assignments, "row").select(
        "item.*", "sequence_id", "offset"
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's sequence index and offset.

    Ties are broken by the lowest sequence index.
    """
    limits = np.array(capacity.limits, np.float64)
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)], 1
    )
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece_index, demand in enumerate(demands):
        selected = num_sequences
        (candidates,) = (residual[0, :num_sequences] >= demand[0]).nonzero()
        if len(candidates):
            remaining = residual.take(candidates, axis=1) - demand[:, None]
            norms = np.where(
                remaining.min(axis=0) >= 0, scale @ np.square(remaining), np.inf
            )
            if norms[best := norms.argmin()] < np.inf:
                selected = candidates[best]
        num_sequences = max(num_sequences, selected + 1)
        sequences[piece_index], offsets[piece_index] = (
            selected,
            limits[0] - residual[0, selected],
        )
        residual[:, selected] -= demand
    return sequences, offsets


def _make_group_packer(capacity: Capacity, num_groups: int):
    def pack_group(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("place")
        sequences, offsets = pack_best_fit(pieces["length"].to_numpy(), capacity)
        sequence_ids = sequences * num_groups + pieces["group"].to_numpy()
        return pa.table(
            {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    return pack_group
