"""Order-independent document fingerprints that can be updated piece by piece.

A document is a multiset of paragraphs (lines).  Every paragraph hashes to a
wide vector, and the fingerprint is the sum of these vectors modulo powers of
two.  Paragraphs may therefore be added or taken away by adding or subtracting
their vectors, and their order does not matter.

The first lanes (64 bits each) tell equal documents from different ones.  The
other lanes (32 bits each) hold random signs summed over a paragraph's
three-word windows: the squared difference of two fingerprints there estimates
how many windows the documents do not share, which gives their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .textarrays import RangeHash, byte_values, find_words, mix, slices, small_batches, text_bytes

EQUAL_LANES, LIKE_LANES = 4, 64
WIDTH = EQUAL_LANES * 8 + LIKE_LANES * 4


def paragraph_sums(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The two groups of lanes of each text: (texts, 4) uint64 and (texts, 64) uint32.

    Null texts count as empty ones, which are one empty paragraph.
    """
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    lines = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    first = np.cumsum(lines) - lines
    values = RangeHash.of(byte_values(data)).between(start, end) + (end - start).astype(np.uint64)
    wide = np.stack([mix(values + np.uint64(0x632BE59BD9B4E019 * (i + 1) % (1 << 64))) for i in range(EQUAL_LANES)], 1)
    equal = np.add.reduceat(wide, first, axis=0) if len(texts) else np.zeros((0, EQUAL_LANES), np.uint64)

    words = find_words(data, offsets)
    grams = RangeHash.of(words.hash).grams(3)
    paragraph = np.searchsorted(start, words.start, "right")
    inside = np.flatnonzero(paragraph[2:] == paragraph[:-2])[:len(grams)]
    doc = np.concatenate([np.repeat(np.arange(len(texts)), lines), words.doc[inside]])
    units = np.concatenate([wide[:, 0], grams[inside]])
    order = np.argsort(doc, kind="stable")
    units, per_doc = units[order], np.bincount(doc, minlength=len(texts))
    like = np.zeros((len(texts), LIKE_LANES), np.int64)
    at = 0
    for i, n in enumerate(per_doc):
        signs = np.unpackbits(units[at:at + n].view(np.uint8).reshape(n, 8), axis=1)
        like[i] = 2 * signs.sum(0, dtype=np.int64) - n
        at += n
    return equal, like.astype(np.uint32)


def fingerprint_texts(texts: list[str | None]) -> list[bytes]:
    """One fingerprint of ``WIDTH`` bytes for each text."""
    equal, like = paragraph_sums(texts)
    return [a.tobytes() + b.tobytes() for a, b in zip(equal, like)]


def combine(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint after inserting (or, with ``sign`` -1, deleting) the other's paragraphs."""
    cut = EQUAL_LANES * 8
    parts = [(np.frombuffer(one[a:b], kind), np.frombuffer(other[a:b], kind))
             for a, b, kind in ((0, cut, np.uint64), (cut, None, np.uint32))]
    return b"".join((x + y if sign > 0 else x - y).tobytes() for x, y in parts)


def likeness(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """0 to 1 for each pair: about the share of three-word windows in common (1: equal)."""
    if not one:
        return np.zeros(0)
    cut = EQUAL_LANES * 8
    a, b = (np.frombuffer(b"".join(x[cut:] for x in side), np.int32).reshape(-1, LIKE_LANES).astype(np.float64) for side in (one, other))
    apart = ((a - b) ** 2).sum(1)
    size = (a ** 2).sum(1) + (b ** 2).sum(1)
    near = np.clip(1 - apart / np.maximum(size, 1), 0, 1)
    return np.where([x == y for x, y in zip(one, other)], 1.0, np.minimum(near, 0.999999))


def in_id_order(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` with ``part``, ``place`` and ``guest``, partitioned and sorted by ``doc_id``.

    Partitions hold neighbouring ids.  Each also ends with a copy (``guest``) of
    the first document of the next one, and the last with one of the very first, so every
    task sees the successor of each document that it owns.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    edges = docs.agg(F.percentile_approx(place, [i / parts for i in range(parts)], max(10_000, 20 * parts)).alias("at"),
                     F.min(place).alias("low")).first()
    edges = sorted({edges["low"], *(edges["at"] or [])} - {None})

    @F.pandas_udf("int")
    def part_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(edges, ids, "right") - 1)

    placed = docs.withColumns({"part": part_of(place), "place": place})
    first = F.col("place").isin(edges)
    own = F.struct("part", "place", F.lit(False).alias("guest"))
    guest = F.struct(F.when(F.col("part") > 0, F.col("part") - 1).otherwise(max(0, len(edges) - 1)).alias("part"),
                     F.lit((1 << 63) - 1).alias("place"), F.lit(True).alias("guest"))
    placed = placed.withColumn("at", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    return (placed.select(*docs.columns, "at.*").repartition(max(1, len(edges)), "part")
            .sortWithinPartitions("part", "place", "guest"))


def edited_fingerprints(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of each text and of an edited copy, with their likeness.

    The edit replaces the last quarter of a text by the start of the next
    document's.  ``docs`` needs ``doc_id`` and ``text`` (null: empty); other columns are
    ignored.  Rows that share a ``doc_id`` follow one another in any order, and null
    ids come first.
    """
    small_batches(docs.sparkSession)
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None
        for batch in slices(batches, "text"):
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text", "guest"))))
            ids, texts, nexts = [], [], []
            for now, doc_id, text, guest in rows:
                if held is not None and part == now:
                    ids.append(held[0])
                    texts.append(held[1])
                    nexts.append(text or "")
                part, held = now, None if guest else (doc_id, text or "")
            if ids:
                yield _compare(ids, texts, nexts)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return in_id_order(docs, parts).mapInArrow(
        fingerprint, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")


def _compare(ids: list, texts: list[str], nexts: list[str]) -> pa.RecordBatch:
    cut = [len(t) // 4 for t in texts]
    edited = [t[:len(t) - n] + after[:n] for t, after, n in zip(texts, nexts, cut)]
    prints = fingerprint_texts([*texts, nexts[-1]])
    # The successor is mostly the next row; where a partition ended, it is not.
    following = prints[1:]
    for i in range(len(texts) - 1):
        if nexts[i] is not texts[i + 1] and nexts[i] != texts[i + 1]:
            following[i] = fingerprint_texts([nexts[i]])[0]
    own, changed = prints[:-1], fingerprint_texts(edited)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array([x.hex() for x in own]), pa.array([x.hex() for x in changed]),
        pa.array(likeness(own, changed)), pa.array(likeness(own, following))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited copies."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edited_fingerprints(load_table(spark, base_dir, "documents"), parts)
