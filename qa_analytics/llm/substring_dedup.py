"""Remove passages of 20 or more words that occur earlier in the corpus.

Fixed blocks anchor the search: every tenth word starts a reference block of ten
words, and every run of ten words probes these blocks.  Any 20 words contain a whole
block, so no repeat escapes.  A hit is extended word by word to both sides
to the maximal exact repeat; the later of its two places loses those words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .repeats import NO_ID, Unit, covered, document_order, flagged_ranges, repeated_segments, search_segments, with_ranges
from .rows import keyed_rows
from .textarrays import RangeHash, find_words, ragged, slices, text_bytes

WINDOW_WORDS, BLOCK_WORDS = 20, 10
WORDS = Unit(WINDOW_WORDS, gram=6, words=True)
#: Text of one search, in bytes.
SEARCH_BYTES = 3 << 20
#: A block with more hits per occurrence than this is settled by sorting whole windows.
MOST_HITS = 32


def _segment_words(table: pa.Table) -> tuple:
    """Word hashes of all segments, each segment's first word, and each word's segment, row's rank, row and place."""
    table = table.combine_chunks()
    words = find_words(*text_bytes(table.column("segment").chunk(0)))
    order, row_key, start = document_order(table), table.column("row_key").to_numpy(), table.column("start").to_numpy()
    place = start[words.doc] + np.arange(len(words.doc)) - words.first[words.doc]
    return words.hash, words.first, words.doc, order[words.doc], row_key[words.doc], place


def _extend(h: np.ndarray, segment: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words next to ``a`` and ``b``, in the direction ``step``, agree pair by pair."""
    reach = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    while len(live):
        x, y = a[live] + step * (reach[live] + 1), b[live] + step * (reach[live] + 1)
        fine = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(h))
        live, x, y = live[fine], x[fine], y[fine]
        fine = (h[x] == h[y]) & (segment[x] == segment[a[live]]) & (segment[y] == segment[b[live]])
        live = live[fine]
        reach[live] += 1
    return reach


def block_repeats(h: np.ndarray, segment: np.ndarray, rank: np.ndarray, place: np.ndarray) -> tuple:
    """Later places of maximal repeats as ``(first word, length)``, and words whose blocks are too frequent for pairs."""
    grams = RangeHash.of(h).grams(BLOCK_WORDS)
    whole = np.flatnonzero(segment[BLOCK_WORDS - 1:] == segment[:len(segment) - BLOCK_WORDS + 1])
    order = whole[np.argsort(grams[whole], kind="stable")]
    edge = np.flatnonzero(np.concatenate([[True], grams[order[1:]] != grams[order[:-1]]])) if len(order) else order
    probes = np.diff(np.append(edge, len(order)))
    is_block = place[order] % BLOCK_WORDS == 0
    before = np.concatenate([[0], np.cumsum(is_block)])
    blocks = before[np.append(edge[1:], len(order))] - before[edge] if len(edge) else probes
    hot = probes * blocks > MOST_HITS * (probes + blocks)
    busy = order[np.repeat(hot, probes)]
    group = np.flatnonzero(~hot & (blocks > 0) & (probes > 1))
    # Every probe of a group meets every block of the group.
    at = ragged(edge[group], probes[group])
    per_probe = np.repeat(blocks[group], probes[group])
    probe = np.repeat(order[at], per_probe)
    block = order[is_block][ragged(np.repeat(before[edge[group]], probes[group]), per_probe)]
    other = probe != block
    probe, block = probe[other], block[other]
    left, right = _extend(h, segment, probe, block, -1), _extend(h, segment, probe, block, 1)
    size = left + right + 1
    swap = (rank[probe] < rank[block]) | ((rank[probe] == rank[block]) & (place[probe] < place[block]))
    later = np.where(swap, block, probe) - left
    same = (rank[probe] == rank[block]) & (place[probe] == place[block])
    fine = (size >= WINDOW_WORDS) & ~same
    return later[fine], size[fine], busy


def _search() -> Callable[[pa.Table], pa.RecordBatch]:
    seen: dict = {"anchor": None, "windows": []}

    def look(table: pa.Table) -> pa.RecordBatch:
        h, first, segment, rank, row_key, place = _segment_words(table)
        later, size, busy = block_repeats(h, segment, rank, place)
        change = np.zeros(len(h) + 1, np.int64)
        np.add.at(change, later, 1)
        np.subtract.at(change, later + size, 1)
        # Windows of segments with very frequent blocks, and of an anchor that fills several
        # tables, are compared as wholes: all but the earliest of equal windows are repeats.
        anchor = table.column("anchor").to_numpy()
        again = anchor == seen["anchor"]
        alone = anchor[0] == anchor[-1]
        wanted = again | alone
        wanted[segment[busy]] = True
        windows = RangeHash.of(h).grams(WINDOW_WORDS)
        at = np.flatnonzero((segment[WINDOW_WORDS - 1:] == segment[:len(segment) - WINDOW_WORDS + 1])
                            & wanted[segment[:len(segment) - WINDOW_WORDS + 1]])
        at = at[np.lexsort((place[at], rank[at], windows[at]))]
        key = windows[at]
        head = np.concatenate([[True], key[1:] != key[:-1]])[:len(at)]
        lead = at[np.flatnonzero(head)][np.cumsum(head) - 1] if len(at) else at
        repeat = (rank[at] != rank[lead]) | (place[at] != place[lead])
        for old in seen["windows"]:
            repeat |= again[segment[at]] & (old[np.minimum(np.searchsorted(old, key), len(old) - 1)] == key)
        np.add.at(change, at[repeat], 1)
        np.subtract.at(change, at[repeat] + WINDOW_WORDS, 1)
        if not alone or not again.all():
            seen["windows"] = []
        seen["anchor"] = anchor[-1] if alone else None
        if alone and len(key):
            seen["windows"].append(np.unique(key))
        edge = np.zeros(len(h), bool)
        edge[first[:-1]] = True
        return flagged_ranges(np.cumsum(change[:-1]) > 0, row_key, place, 1, edge)

    return look


def repeated_passages(rows: DataFrame) -> DataFrame:
    """``(row_key, start, end)``: word ranges of ``keyed_rows`` covered by windows that occur earlier.

    Earlier means a smaller ``doc_id``, or the same row and a smaller start.  Rows without an
    id come first; among these, and among rows that share an id, the order is that of their keys.
    """
    return search_segments(repeated_segments(rows, WORDS), _search, SEARCH_BYTES)


def deduplicated(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: every text without its repeated passages.

    ``docs`` needs ``doc_id`` and ``text`` (null: no words); other columns are ignored.
    The kept words are joined by single spaces.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(data, offsets)
            gone = covered(batch.column("starts"), batch.column("ends"), words.first)
            start, end, doc = words.start[~gone], words.end[~gone], words.doc[~gone]
            spaced = np.append(data, np.uint8(32))
            size = end - start + 1
            last = np.append(doc[1:] != doc[:-1], True)[:len(doc)]
            index = ragged(start, size)
            index[np.cumsum(size) - 1] = len(data)
            solid = np.ones(len(index), bool)
            solid[(np.cumsum(size) - 1)[last]] = False
            per_doc = np.bincount(doc, size - last, len(offsets) - 1).astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(per_doc)])
            kept = pa.Array.from_buffers(pa.large_string(), len(per_doc),
                                         [None, pa.py_buffer(bounds), pa.py_buffer(spaced[index][solid])])
            n_words = np.diff(words.first)
            removed = n_words - np.bincount(doc, minlength=len(n_words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(removed),
                                              kept.cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    rows = keyed_rows(docs.select("doc_id", "text"))
    kept = with_ranges(rows, repeated_passages(rows)).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, and ``n_chars`` brought up to date if there.

    What is kept keeps its blanks and line breaks.  A document whose words all go is
    left out; one that had none stays.
    """
    at_text = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(data, offsets)
            gone = covered(batch.column("starts"), batch.column("ends"), words.first)
            # A removed word takes the blanks behind it along.
            end = np.append(words.start[1:], len(data))[:len(words.start)]
            end = np.minimum(end, offsets[words.doc + 1])
            keep = np.ones(len(data), bool)
            keep[ragged(words.start[gone], (end - words.start)[gone])] = False
            total = np.concatenate([[0], np.cumsum(keep)])
            left = total[offsets[1:]] - total[offsets[:-1]]
            texts = pa.Array.from_buffers(pa.large_string(), len(left), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(left)])), pa.py_buffer(data[keep])]).cast(pa.string())
            texts = pc.if_else(pc.is_null(batch.column("text")), pa.scalar(None, pa.string()), texts)
            removed = np.bincount(words.doc[gone], minlength=len(left))
            columns = batch.column("row").flatten()
            columns.insert(at_text, texts)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(
                pa.array((removed < np.diff(words.first)) | (removed == 0)))

    names = docs.columns
    given = docs.withColumn("text", F.col("text").cast("string"))
    keyed = keyed_rows(given)
    # The other columns travel in one struct, whatever their names.
    rest = keyed.select("row_key", F.struct(*[F.col("row")[c].alias(c) for c in names if c != "text"]).alias("row"))
    cleaned = (with_ranges(keyed, repeated_passages(keyed)).join(rest, "row_key")
               .mapInArrow(cut, given.schema))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cleaned


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every stored document, as a count and a checksum of its kept words."""
    return deduplicated(load_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
