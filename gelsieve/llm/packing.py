"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each task streams its documents into a fixed number of open windows (bins). A piece goes into the
best-fitting window; if none has space, the fullest window is flushed. Windows still open at the end
of a task are merged with those of neighbouring tasks. Only these leftover windows are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.llm.batches import Batches, map_batches, map_groups
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.tokenizing import Encoder
from gelsieve.llm.words import iter_text_slices
from gelsieve.sources.scratch import staged

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
    }
)

# A sequence ID stores a per-partition counter in these low bits and the partition ID in the high bits.
_COUNT_BITS = 32
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous token span at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self.token_ids[: length * ID_BYTES]
        tail = self.token_ids[length * ID_BYTES :]
        return (
            self._replace(length=length, token_ids=head),
            self._replace(
                start=self.start + length, length=self.length - length, token_ids=tail
            ),
        )


class SequencePacker:
    """Best-fit bin packer with a fixed number of open windows."""

    def __init__(self, number: int, capacity: int) -> None:
        self.capacity = capacity
        self.windows: list[list[Piece]] = [[] for _ in range(number)]
        self.rooms = [(capacity, slot) for slot in range(number)]

    def place(self, pieces: Iterable[Piece], max_room: int) -> Iterator[list[Piece]]:
        """Add each piece to the best-fitting window and yield completed windows.

        A window with more than ``max_room`` free space is filled with the head of the incoming piece first.
        """
        for piece in pieces:
            if piece.length == self.capacity:
                yield [piece]
                continue
            if piece.length > self.rooms[-1][0]:
                if (min_free_space := self.rooms[0][0]) > max_room:
                    head, piece = piece.cut(min_free_space)
                    self._put(head)
                yield self._close_fullest()
            self._put(piece)
        while self.rooms[0][0] <= max_room:
            yield self._close_fullest()

    def squeeze(self, pieces: Iterable[Piece]) -> None:
        """Pack pieces without flushing, splitting oversized ones across the emptiest windows. The total must fit."""
        for piece in pieces:
            while piece.length > (max_free_space := self.rooms[-1][0]):
                head, piece = piece.cut(max_free_space)
                self._put(head)
            self._put(piece)

    def leftovers(self) -> Iterator[list[Piece]]:
        yield from filter(None, self.windows)

    def _put(self, piece: Piece) -> None:
        free_space, slot = self.rooms.pop(bisect_left(self.rooms, (piece.length, 0)))
        self.windows[slot].append(piece)
        insort(self.rooms, (free_space - piece.length, slot))

    def _close_fullest(self) -> list[Piece]:
        _, slot = self.rooms.pop(0)
        window, self.windows[slot] = self.windows[slot], []
        insort(self.rooms, (self.capacity, slot))
        return window


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    open_windows: int = 128,
    merged_tasks: int = 8,
    max_padding: float = 0.02,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``padding``, ``token_ids`` and ``pieces``.

    ``token_ids`` holds unpadded little-endian uint32 IDs. ``padding`` is the number of tokens needed
    to reach ``capacity``, or 0 if the length is a power of two. ``pieces`` maps each document span
    to its ``offset`` in the sequence. Documents longer than ``capacity`` are split into full
    sequences and a remainder. Others stay intact unless the unused fraction of a sequence would
    exceed ``max_padding``. Leftovers from each group of ``merged_tasks`` tasks are repacked, longest
    piece first, into the fewest windows, so no task holds more than ``merged_tasks * open_windows``.

    Only ``doc_id`` and ``text`` are read. Null or empty text encodes to just the end token, and a null
    ``doc_id`` is preserved. Rows are not deduplicated. Empty input produces no sequences.
    """
    if min(capacity, open_windows, merged_tasks) < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The sizes must be positive, and max_padding at least 0 and below 1"
        )

    def pack_partition(batches: Batches) -> Batches:
        packer = SequencePacker(open_windows, capacity)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNT_BITS)
        completed_windows = packer.place(
            _tokenize_and_split(batches, encoder, capacity), int(max_padding * capacity)
        )
        yield from _to_record_batches(
            completed_windows, sequence_ids, is_leftover=False
        )
        yield from _to_record_batches(
            packer.leftovers(), sequence_ids, is_leftover=True
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        pieces = sorted(
            chain.from_iterable(map(_unpack_sequence, rows)),
            key=lambda piece: -piece.length,
        )
        packer = SequencePacker(
            math.ceil(sum(piece.length for piece in pieces) / capacity), capacity
        )
        packer.squeeze(pieces)
        # Each task emits its leftovers last, so IDs from the highest leftover ID onwards cannot collide.
        sequence_ids = count(rows[-1]["sequence_id"])
        merged_batches = _to_record_batches(
            packer.leftovers(), sequence_ids, is_leftover=False
        )
        return pa.Table.from_batches(merged_batches, _SEQUENCE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    packed = staged(map_batches(texts, pack_partition, _SEQUENCE_SCHEMA), "windows")
    group_id = F.floor(F.shiftright("sequence_id", _COUNT_BITS) / merged_tasks)
    merged = map_groups(
        packed.filter("is_leftover").withColumn("team", group_id),
        ["team"],
        merge_leftovers,
        _SEQUENCE_SCHEMA,
    )

    n_tokens = (F.length("token_ids") / ID_BYTES).cast("long")
    padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    return (
        packed.filter("NOT is_leftover")
        .unionByName(merged)
        .select(
            "sequence_id",
            n_tokens.alias("n_tokens"),
            padding.alias("padding"),
            "token_ids",
            "pieces",
        )
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` into one row per piece, with its slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    first_byte = F.col("offset") * ID_BYTES + 1
    n_bytes = F.col("length") * ID_BYTES
    return pieces.withColumn(
        "token_ids", F.substr("token_ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


def _tokenize_and_split(
    batches: Batches, encoder: Encoder, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            token_ids, offsets = encoder.encode(texts)
            for doc_start, doc_end, doc_id in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), doc_ids
            ):
                for start in range(doc_start, doc_end, capacity):
                    chunk = token_ids[start : min(start + capacity, doc_end)].astype(
                        "<u4"
                    )
                    yield Piece(
                        doc_id,
                        start - doc_start,
                        len(chunk),
                        doc_end - doc_start,
                        chunk.tobytes(),
                    )


def _to_record_batches(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int], is_leftover: bool
) -> Batches:
    def build_piece_metadata(window: list[Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in window), initial=0)
        return [(*piece[:-1], offset) for piece, offset in zip(window, offsets)]

    for batch in batched(windows, _SEQUENCES_PER_BATCH):
        columns = {
            "sequence_id": [next(sequence_ids) for _ in batch],
            "token_ids": [
                b"".join(piece.token_ids for piece in window) for window in batch
            ],
            "pieces": [build_piece_metadata(window) for window in batch],
            "is_leftover": [is_leftover] * len(batch),
        }
        yield pa.record_batch(columns, _SEQUENCE_SCHEMA)


def _unpack_sequence(window: dict) -> Iterator[Piece]:
    for piece in window["pieces"]:
        first_byte = piece.pop("offset") * ID_BYTES
        token_ids = window["token_ids"][
            first_byte : first_byte + piece["length"] * ID_BYTES
        ]
        yield Piece(**piece, token_ids=token_ids)
