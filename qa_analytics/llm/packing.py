"""Pack documents into fixed-length training sequences, best fit decreasing.

A document longer than a sequence is first cut into full windows.  What is left
of each document is placed, longest first, into the open sequence with the least
room that still takes it; a segment tree indexed by remaining room finds that
sequence in logarithmic time.  Every task packs what it reads, in blocks
of bounded size, so nothing is shuffled and a lost task repeats only itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .textarrays import binary_column, ragged, slices, small_batches
from .tokens import END_ID, piece_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
#: Ids that one task holds before it packs them: about five hundred sequences, so that few stay part-filled.
BLOCK_TOKENS = 1_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by remaining room, with a segment tree over the rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, value: bool) -> None:
        node = room + self._leaves
        self._any[node] = value
        while node > 1:
            node //= 2
            now = self._any[2 * node] or self._any[2 * node + 1]
            if self._any[node] == now:
                break
            self._any[node] = now

    def add(self, room: int, sequence: int) -> None:
        if room:
            if not self._open[room]:
                self._mark(room, True)
            self._open[room].append(sequence)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest sequence with at least ``length`` room, as (room, sequence)."""
        node = length + self._leaves
        if not self._any[node]:
            while node > 1 and (node & 1 or not self._any[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence = self._open[room].pop()
        if not self._open[room]:
            self._mark(room, False)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences used."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        rooms.add(room - length, number)
    return sequence, offset, used


def _pack_block(doc_ids: list, ids: list[bytes], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    total = np.array([len(x) // 4 for x in ids], np.int64)
    full, rest = total // capacity, total % capacity
    doc = np.concatenate([np.repeat(np.arange(len(ids)), full), np.flatnonzero(rest)])
    windows = ragged(np.zeros(len(ids), np.int64), full)
    start = np.concatenate([windows * capacity, (full * capacity)[rest > 0]])
    length = np.concatenate([np.full(len(windows), capacity), rest[rest > 0]])
    sequence, offset, used = best_fit_decreasing(length[len(windows):], capacity)
    sequence = np.concatenate([np.arange(len(windows)), sequence + len(windows)]) + first
    offset = np.concatenate([np.zeros(len(windows), np.int64), offset])
    data = np.frombuffer(b"".join(ids), np.uint32)
    taken = data[ragged((np.cumsum(total) - total)[doc] + start, length)]
    batch = pa.RecordBatch.from_arrays([
        pa.array(doc_ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
        binary_column(taken, length * 4), pa.array(total[doc]), pa.array(sequence), pa.array(offset)],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return batch, first + len(windows) + used


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document's ids end with an end id, so a null or empty text gives one piece of
    one id.  Repeated rows are packed as often as they occur, and a null
    ``doc_id`` stays null.  ``ids`` holds little-endian 32-bit ids.  Sequences
    number from the task's partition, have no gaps inside, and are padded at
    their end by whoever stacks them.
    """
    small_batches(docs.sparkSession)
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        doc_ids, ids, held, coder = [], [], 0, piece_encoder(tokenizer)
        for batch in slices(batches, "text"):
            doc_ids += batch.column("doc_id").to_pylist()
            new = [x + end for x in coder.encode(batch.column("text").to_pylist())]
            ids += new
            held += sum(map(len, new)) // 4
            if held >= block_tokens:
                packed, next_id = _pack_block(doc_ids, ids, capacity, next_id)
                yield from _in_parts(packed)
                doc_ids, ids, held = [], [], 0
        if ids:
            yield from _in_parts(_pack_block(doc_ids, ids, capacity, next_id)[0])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def _in_parts(batch: pa.RecordBatch, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents packed, with a checksum in place of each piece's ids."""
    pieces = packed_sequences(load_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
