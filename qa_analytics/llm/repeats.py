"""Bring together all places where long passages of a corpus may repeat.

A repeat is a window of ``window`` symbols (bytes or words) that also occurs
elsewhere.  Every window has an *anchor*: the smallest hash among its runs of ``gram``
symbols.  Equal windows have equal anchors, so all copies of a passage
meet when text is shuffled by anchor.  Neighbouring windows mostly share their anchor and
travel as one segment.  An anchor that occurs once in the whole corpus cannot belong to a
repeat; its text never leaves its task.

The operators search the segments that meet, each in its own way, and return ranges
of rows; ``with_ranges`` puts these back beside their texts.  Rows are told apart by the keys of
``keyed_rows``; their ids only say which of two places is earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir, shuffles_removed
from .textarrays import (RangeHash, binary_column, byte_values, find_words, mix, ragged, slices, slide_min,
                         small_batches, text_bytes)

#: The id that rows without one are filed under.
NO_ID = -(1 << 63)
SEGMENT = "anchor long, doc_id long, row_key long, start long, segment binary"
RANGE = "row_key long, start long, end long"


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``window`` bytes or words, anchored by runs of ``gram``."""

    window: int
    gram: int
    words: bool

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbol values, first symbol of each document, and each symbol's byte range."""
        if self.words:
            words = find_words(data, offsets)
            return words.hash, words.first, words.start, words.end
        at = np.arange(len(data))
        return byte_values(data), offsets, at, at + 1


@dataclass
class Runs:
    """Runs of neighbouring windows with the same anchor."""

    anchor: np.ndarray
    start: np.ndarray  # first window, as a symbol of the batch
    windows: np.ndarray
    doc: np.ndarray
    inner: np.ndarray  # anchors that occur twice within reach of one another


def anchor_runs(values: np.ndarray, first: np.ndarray, unit: Unit) -> Runs:
    """All runs of the batch; documents shorter than a window have none."""
    n, width = len(values) - unit.window + 1, unit.window - unit.gram + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return Runs(none.astype(np.uint64), none, none, none, none.astype(np.uint64))
    grams = RangeHash.of(values).grams(unit.gram)
    low = slide_min(grams, width)
    count = np.maximum(np.diff(first) - unit.window + 1, 0)
    docs = np.flatnonzero(count)
    inside = np.zeros(n + 1, np.int8)
    inside[first[docs]] += 1
    inside[first[docs] + count[docs]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    begin = inside.copy()
    begin[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    begin[first[docs]] = True
    start = np.flatnonzero(begin)
    doc = np.searchsorted(first, start, "right") - 1
    end = np.minimum(np.append(start[1:], n), first[doc] + count[doc])

    pad = np.zeros(width - 1, np.uint64)
    used = ~slide_min(~np.concatenate([pad, np.where(inside, low, 0), pad]), width) == grams
    at = np.flatnonzero(used)
    near = (grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) <= width)
    return Runs(low[start], start, end - start, doc, grams[at[1:][near]])


def _texts(rows: DataFrame) -> DataFrame:
    small_batches(rows.sparkSession)
    # An inner join asks for keys that are not null.  With the same filter everywhere, texts are shuffled by key only once.
    return rows.where(F.col("row_key").isNotNull()).select("row_key", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("row.text").cast("string").alias("text"))


def document_order(table: pa.Table) -> np.ndarray:
    """For every segment, the rank of its row: by id, then by key."""
    doc_id, row_key = table.column("doc_id").to_numpy(), table.column("row_key").to_numpy()
    order = np.lexsort((row_key, doc_id))
    rank = np.zeros(len(order), np.int64)
    rank[order[1:]] = np.cumsum(row_key[order[1:]] != row_key[order[:-1]])
    return rank


def repeated_segments(rows: DataFrame, unit: Unit) -> DataFrame:
    """The segments of all anchors that occur more than once in ``keyed_rows``, as ``SEGMENT`` rows.

    Within a batch, only one row of an anchor goes to the shuffle that counts
    it, so an anchor that a third of all documents share stays small there.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, first, _, _ = unit.symbols(*text_bytes(batch.column("text")))
            runs = anchor_runs(values, first, unit)
            if not len(runs.start):
                continue
            _, lead, which, count = np.unique(runs.anchor, return_index=True, return_inverse=True, return_counts=True)
            twice = (count > 1)[which] | np.isin(runs.anchor, runs.inner)
            place = runs.start - first[runs.doc]
            row_key = batch.column("row_key").to_numpy()[runs.doc]
            meet = mix(row_key.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + place.astype(np.uint64))
            meet[lead] = runs.anchor[lead]
            yield pa.RecordBatch.from_arrays([pa.array(meet.view(np.int64)), pa.array(row_key), pa.array(place.astype(np.int32)),
                                              pa.array(twice)], names=["meet", "row_key", "start", "twice"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            values, first, begin, end = unit.symbols(data, offsets)
            runs = anchor_runs(values, first, unit)
            starts = batch.column("starts")
            wanted = np.repeat(first[:-1], np.diff(starts.offsets.to_numpy())) + starts.flatten().to_numpy()
            take = np.flatnonzero(np.isin(runs.start, wanted))
            if not len(take):
                continue
            start, doc = runs.start[take], runs.doc[take]
            low, high = begin[start], end[start + runs.windows[take] + unit.window - 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.anchor[take].view(np.int64)), batch.column("doc_id").take(pa.array(doc)),
                 batch.column("row_key").take(pa.array(doc)), pa.array(start - first[doc]),
                 binary_column(data[ragged(low, high - low)], high - low)],
                names=["anchor", "doc_id", "row_key", "start", "segment"])

    found = _texts(rows).mapInArrow(anchors, "meet long, row_key long, start int, twice boolean")
    shared = (found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("meet")))
              .where(F.col("twice") | (F.col("n") > 1))
              .groupBy("row_key").agg(F.collect_list("start").alias("starts")))
    # Stored, so that what was counted is off the disk before the segments are shuffled.
    path = fresh_dir(rows.sparkSession, "shared") + "/starts"
    with shuffles_removed(rows.sparkSession):
        shared.write.parquet(path)
    return _texts(rows).join(rows.sparkSession.read.parquet(path), "row_key").mapInArrow(cut, SEGMENT)


def search_segments(segments: DataFrame, search: Callable[[], Callable[[pa.Table], pa.RecordBatch]],
                    most: int) -> DataFrame:
    """Run ``search()`` on tables of about ``most`` bytes that hold whole anchors, earliest rows first.

    An anchor with more text than that comes in several tables, one after another; the
    function that ``search`` returns keeps what it needs between them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look, held, size = search(), [], 0
        for batch in slices(batches, "segment", most // 4):
            held.append(batch)
            size += batch.nbytes
            if size < most:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            cut = int(np.flatnonzero(anchor == anchor[-1])[0]) or len(anchor)
            yield look(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
        if held:
            yield look(pa.Table.from_batches(held))

    return (segments.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row_key", "start").mapInArrow(run, RANGE))


def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(row_key, doc_id, text, starts, ends)`` for every one of ``keyed_rows``, with the ranges found in it (or null)."""
    listed = ranges.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (_texts(rows).join(listed, "row_key", "left")
            .select("row_key", "doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends")))


def covered(starts: pa.Array, ends: pa.Array, first: np.ndarray) -> np.ndarray:
    """For every symbol of a batch, whether a range of its document covers it."""
    change = np.zeros(int(first[-1]) + 1, np.int64)
    if len(flat := starts.flatten()):
        size = starts.value_lengths().fill_null(0).to_numpy()
        base, top = np.repeat(first[:-1], size), np.repeat(first[1:], size)
        np.add.at(change, np.minimum(base + flat.to_numpy(), top), 1)
        np.subtract.at(change, np.minimum(base + ends.flatten().to_numpy(), top), 1)
    return np.cumsum(change[:-1]) > 0


def flagged_ranges(flags: np.ndarray, row_key: np.ndarray, place: np.ndarray, window: int, edge: np.ndarray) -> pa.RecordBatch:
    """``RANGE`` rows for runs of flagged windows; ``edge`` marks each segment's first window."""
    begin, finish = flags.copy(), flags.copy()
    begin[1:] &= ~flags[:-1] | edge[1:]
    finish[:-1] &= ~flags[1:] | edge[1:]
    a, b = np.flatnonzero(begin), np.flatnonzero(finish)
    return pa.RecordBatch.from_arrays([pa.array(row_key[a]), pa.array(place[a]), pa.array(place[b] + window)],
                                      names=["row_key", "start", "end"])
