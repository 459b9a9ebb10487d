"""Pack documents into training sequences using bounded-space best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from refinery.llm.batches import (
    map_batches,
    cache_per_worker,
    split_batches,
    sanitize_text,
)
from refinery.llm.tokens import ID_BYTES, DocumentTokenizer, ids_to_binary
from refinery.session import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# sequence_id = partition id * `IDS_PER_PARTITION` + counter. Ids for merged leftovers start at the range's midpoint.
IDS_PER_PARTITION = 2**33
PARTITIONS_PER_MERGE = 4


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


@dataclass
class PackedWindow:
    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Maintains up to `max_open` open windows of `capacity` tokens, sorted by remaining capacity."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self.open: list[PackedWindow] = []
        self._capacity = capacity
        self._max_open = max_open
        self._ids = count(first_id)

    def place(self, piece: Piece) -> PackedWindow | None:
        """Add `piece` to the best-fitting window and return the window closed as a result, if any."""
        sort_key = attrgetter("room")
        best_index = bisect_left(self.open, piece.length, key=sort_key)
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else PackedWindow(next(self._ids), self._capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if not window.room:
            return window
        evicted = self.open.pop(0) if len(self.open) == self._max_open else None
        insort(self.open, window, key=sort_key)
        return evicted


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    *,
    capacity: int = 1024,
    open_windows: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize `docs` and pack them into sequences of at most `capacity` tokens, returning one row per piece.

    The columns are `doc_id`, `start` (token offset in the document), `length`, `ids`, `doc_tokens`, `sequence_id`
    and `offset` (token offset in the sequence, with no gaps from 0). Sequence ids are unique but not consecutive.

    Each partition is packed in a streaming pass with up to `open_windows` open sequences. A document is split only
    if it exceeds `capacity` or crosses a sequence boundary when leftovers are merged. Only leftovers are shuffled.
    Assignments are materialized to scratch storage, so losing an executor cannot mix two different packings.

    Null or empty text yields only the end-of-document token. Rows with null or duplicate ids are packed in full,
    like any other row. Ties on remaining capacity go to the least recently updated window. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer.encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encode = get_encoder()
        packer = BestFitPacker(
            capacity, open_windows, TaskContext.get().partitionId() * IDS_PER_PARTITION
        )
        for batch in split_batches(batches, "text"):
            encoded = zip(
                batch["doc_id"].to_pylist(),
                ids_to_binary(*encode(batch["text"])).to_pylist(),
            )
            pieces = (
                piece
                for doc_id, ids in encoded
                for piece in _split_document(doc_id, ids, capacity)
            )
            yield from _piece_columns(
                filter(None, map(packer.place, pieces)), is_leftover=False
            )
        yield from _piece_columns(packer.open, is_leftover=True)

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    packed_df = materialize(
        map_batches(texts, f"{PIECE_SCHEMA}, is_leftover boolean", pack_partition)
    )
    closed_df = packed_df.filter("NOT is_leftover").drop("is_leftover")
    return closed_df.unionByName(
        _merge_leftovers(packed_df.filter("is_leftover"), capacity)
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `capacity` unless the token count is a power of two, which trainers can batch without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    n_tokens = len(ids) // ID_BYTES
    for start in range(0, n_tokens, capacity):
        length = min(capacity, n_tokens - start)
        yield Piece(
            doc_id,
            start,
            length,
            ids[start * ID_BYTES : (start + length) * ID_BYTES],
            n_tokens,
        )


def _piece_columns(
    windows: Iterable[PackedWindow], is_leftover: bool
) -> Iterator[list]:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, window.sequence_id, offset, is_leftover))
            offset += piece.length
    if rows:
        yield list(zip(*rows))


def _merge_leftovers(pieces: DataFrame, capacity: int) -> DataFrame:
    """Concatenate the open windows of each group of `PARTITIONS_PER_MERGE` partitions and split them into sequences.

    Almost all of these windows are over half full, so they cannot be merged without splitting. This leaves at most
    one partial sequence per group.
    """
    ids_per_group = PARTITIONS_PER_MERGE * IDS_PER_PARTITION
    preceding_rows = (
        Window.partitionBy("first_id")
        .orderBy("sequence_id", "offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "first_id",
            expr(
                f"sequence_id div {ids_per_group} * {ids_per_group} + {IDS_PER_PARTITION // 2}"
            ),
        )
        .withColumn("at", zeroifnull(F.sum("length").over(preceding_rows)))
        .withColumn(
            "number",
            expr(
                f"explode(sequence(at div {capacity}, (at + length - 1) div {capacity}))"
            ),
        )
        .withColumn("skipped", expr(f"greatest(number * {capacity} - at, 0)"))
        .withColumn(
            "taken", expr(f"least((number + 1) * {capacity} - at, length) - skipped")
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped * {ID_BYTES} + 1), int(taken * {ID_BYTES})) AS ids",
            "doc_tokens",
            "first_id + number AS sequence_id",
            f"(at + skipped) % {capacity} AS offset",
        )
    )
