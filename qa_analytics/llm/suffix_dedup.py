"""Remove strings of 100 or more bytes that occur earlier in the corpus.

Text that may repeat is dealt to shards by content.  Each shard takes equal pieces once and sorts all their
suffixes into a suffix array by Larsson-Sadakane refinement: suffixes are ordered by
a short prefix first, and groups that still tie are ordered by the rank of the suffix
behind that prefix, which doubles the sorted length each time.  Kasai's rule then gives the
common prefix of neighbours, and neighbours that share 100 bytes hold the same string.
Strings of a passage that fills several shards are matched between their suffix
arrays by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .repeats import NO_ID, Unit, covered, flagged_ranges, repeated_segments, search_segments, with_ranges
from .rows import keyed_rows
from .textarrays import binary_column, slices, text_bytes

WINDOW_BYTES = 100
BYTES = Unit(WINDOW_BYTES, gram=24, words=False)
#: Suffixes of one shard; two ranks and a position of this size fit into 64 bits.
SHARD_BITS = 21
SHARD_BYTES = (1 << SHARD_BITS) * 3 // 4
_FIRST_BYTES = 5
_MARK = 6  # bytes that end a segment: 0xFF and five octal digits, none of which UTF-8 uses


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in order; the text must end with a unique symbol."""
    n, bits = len(text), np.uint64(SHARD_BITS)
    low = np.uint64((1 << SHARD_BITS) - 1)
    padded = np.concatenate([text, np.zeros(_FIRST_BYTES, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(_FIRST_BYTES):
        key = key << np.uint64(8) | padded[i:i + n]
    key = np.sort(key << bits | np.arange(n, dtype=np.uint64))
    array = (key & low).astype(np.int64)
    prefix = key >> bits
    head = np.concatenate([[True], prefix[1:] != prefix[:-1]])
    slot = np.arange(n)
    rank = np.zeros(2 * n + 1, np.int64)  # suffixes beyond the end rank first
    rank[array] = slot[head][np.cumsum(head) - 1] + 1
    tied = ~(head & np.append(head[1:], True))
    slot, reach = slot[tied], _FIRST_BYTES
    while len(slot):
        at = array[slot]
        key = np.sort((rank[at].astype(np.uint64) << bits | rank[np.minimum(at + reach, 2 * n)].astype(np.uint64)) << bits
                      | at.astype(np.uint64))
        at = (key & low).astype(np.int64)
        pair = key >> bits
        head = np.concatenate([[True], pair[1:] != pair[:-1]])
        array[slot] = at
        rank[at] = slot[head][np.cumsum(head) - 1] + 1
        tied = ~(head & np.append(head[1:], True))
        slot, reach = slot[tied], reach * 2
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int, strip: int = 256) -> np.ndarray:
    """For each suffix in order, the bytes (``most`` at most) shared with the one before it.

    Kasai's rule: a suffix shares at least one byte less with its neighbour than the suffix
    one position earlier does with its own.  The text is walked in strips, all at once.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    padded = np.append(text, np.zeros(most + 1, np.uint8))
    shared = np.zeros(n, np.int64)
    at = np.arange(0, n, strip)
    end = np.minimum(at + strip, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        longer = (length < most) & (other >= 0) & (padded[at + length] == padded[other + length])
        done = ~longer
        shared[at[done]] = length[done]
        length = np.where(longer, length + 1, np.maximum(length - 1, 0))
        at = at + done
        live = at < end
        if not live.all():
            at, end, length = at[live], end[live], length[live]
    return shared[array]


def _windows_as_strings(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The window at each position as a fixed-length string that sorts as its bytes do."""
    return (np.lib.stride_tricks.sliding_window_view(text, WINDOW_BYTES)[at] + np.uint8(1)).view(f"S{WINDOW_BYTES}").ravel()


def _search() -> Callable[[pa.Table], pa.RecordBatch]:
    earlier: dict = {"anchor": None, "strings": []}

    def shard(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data, offsets = text_bytes(table.column("segment").chunk(0))
        row_key, start, anchor = (table.column(c).to_numpy() for c in ("row_key", "start", "anchor"))
        size = np.diff(offsets)
        first = offsets[:-1] + _MARK * np.arange(len(size))
        text = np.zeros(len(data) + _MARK * len(size), np.uint8)
        segment = np.repeat(np.arange(len(size)), size + _MARK)
        inner = np.arange(len(text)) - first[segment]
        text[inner < size[segment]] = data
        text[first + size] = 0xFF
        for i in range(_MARK - 1):
            text[first + size + 1 + i] = 0xF8 + (np.arange(len(size)) >> 3 * i) % 8
        is_window = inner <= size[segment] - WINDOW_BYTES

        array = suffix_array(text)
        fresh = common_prefixes(text, array, WINDOW_BYTES) < WINDOW_BYTES
        kept = is_window[array]
        at, group = array[kept], np.cumsum(fresh)[kept]
        head = np.concatenate([[True], group[1:] != group[:-1]])[:len(at)]
        group = np.cumsum(head) - 1
        # Equal windows have the same anchor, whose rows come in the order of document and start: the
        # smallest position is the earliest.
        first_at = np.minimum.reduceat(at, np.flatnonzero(head)) if len(at) else at
        lead = first_at[group]
        place = start[segment] + inner
        repeat = (row_key[segment[at]] != row_key[segment[lead]]) | (place[at] != place[lead])
        flags = np.zeros(len(text), bool)
        flags[at[repeat]] = True

        again, alone = anchor == earlier["anchor"], anchor[0] == anchor[-1]
        if again.any() or alone:
            strings = _windows_as_strings(text, first_at)
            known = np.zeros(len(first_at), bool)
            for old in earlier["strings"]:
                near = old[np.minimum(np.searchsorted(old, strings), len(old) - 1)]
                known |= (near == strings) & again[segment[first_at]]
            flags[at[known[group] & again[segment[at]]]] = True
            if not again.all():
                earlier["strings"] = []
            if alone:
                earlier["strings"].append(strings[~known])
        earlier["anchor"] = anchor[-1] if alone else None
        if not alone:
            earlier["strings"] = []
        earlier["strings"] = [s for s in earlier["strings"] if len(s)]
        return flagged_ranges(flags[is_window], row_key[segment[is_window]], place[is_window], WINDOW_BYTES,
                              inner[is_window] == 0)

    def look(table: pa.Table) -> pa.RecordBatch:
        # Equal segments hold the same strings, so all but the earliest one repeat as a whole.
        table = table.combine_chunks()
        segment = table.column("segment").chunk(0)
        first = np.sort(np.unique(segment.dictionary_encode().indices.to_numpy(), return_index=True)[1])
        again = np.ones(len(table), bool)
        again[first] = False
        start = table.column("start").to_numpy()[again]
        copies = pa.RecordBatch.from_arrays(
            [pa.array(table.column("row_key").to_numpy()[again]), pa.array(start),
             pa.array(start + np.diff(text_bytes(segment)[1])[again])], names=["row_key", "start", "end"])
        return _joined([copies, different(table.take(pa.array(first)) if again.any() else table)])

    def different(table: pa.Table) -> pa.RecordBatch:
        # One segment longer than a shard is cut into overlapping pieces, which hold the same windows.
        size = np.diff(text_bytes(table.column("segment").combine_chunks())[1])
        if len(table) > 1 and size.sum() + _MARK * len(size) >= 1 << SHARD_BITS:
            half = len(table) // 2
            anchor = table.column("anchor").to_numpy()
            if anchor[0] != anchor[-1]:
                half = int(np.searchsorted(anchor, anchor[half])) or int(np.searchsorted(anchor, anchor[half], "right"))
            return _joined([different(table.slice(0, half)), different(table.slice(half))])
        if len(table) == 1 and size[0] + _MARK >= 1 << SHARD_BITS:
            row = table.to_pylist()[0]
            half = len(row["segment"]) // 2
            parts = [row | {"segment": row["segment"][:half + WINDOW_BYTES - 1]},
                     row | {"segment": row["segment"][half:], "start": row["start"] + half}]
            return _joined([different(pa.Table.from_pylist([p], table.schema)) for p in parts])
        return shard(table)

    return look


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if sum(len(p) for p in parts) else parts[0]


def repeated_strings(rows: DataFrame) -> DataFrame:
    """``(row_key, start, end)``: byte ranges of ``keyed_rows`` covered by strings that occur earlier.

    Earlier means a smaller ``doc_id``, or the same row and a smaller start.  Rows without an
    id come first; among these, and among rows that share an id, the order is that of their keys.
    """
    return search_segments(repeated_segments(rows, BYTES), _search, SHARD_BYTES)


def deduplicated(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: the bytes of every text without its repeated strings.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are ignored.  A
    removed string may end inside a character, so ``kept`` is binary.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            gone = covered(batch.column("starts"), batch.column("ends"), offsets)
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[offsets[1:]] - total[offsets[:-1]]
            begin = gone.copy()
            begin[1:] &= ~gone[:-1]
            edge = offsets[:-1][np.diff(offsets) > 0]
            begin[edge] = gone[edge]
            spans = np.concatenate([[0], np.cumsum(begin)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed),
                 pa.array(spans[offsets[1:]] - spans[offsets[:-1]]), binary_column(data[~gone], np.diff(offsets) - removed)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = keyed_rows(docs.select("doc_id", "text"))
    kept = with_ranges(rows, repeated_strings(rows)).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every stored document, as counts and a checksum of its kept bytes."""
    return deduplicated(load_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
