"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two linked documents share at least four fifths of each one's shingles.  The join
uses that bound three times, and never loses a link:

1. a text with too many shingles that no other text has cannot have a partner;
2. the rest are ordered from rare to frequent shingles.  The first one that two partners share is
   among the first fifth of each, and its place there bounds the size of the partner, so only
   texts of fitting sizes with such a shingle in common are brought together;
3. there, each document searches an inverted index for all that reach the required
   overlap (T-occurrence search by DivideSkip): short lists are merged and counted, and only
   what can still reach the overlap is looked up in the long lists, by binary search.

Equal sets are joined as one, so copies cost nothing beyond step 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..operators.graphs import connected_components
from ..session import fresh_dir, shuffles_removed
from ..sources.tables import load_table
from .textarrays import RangeHash, find_words, lower_ascii, mix, slices, small_batches, text_bytes

SHINGLE_WORDS = 5
#: Least similarity in percent: 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Every so-manieth shingle is counted over the whole corpus in step 1.
COUNTED_PART = 4
FREQUENCY_BITS, FREQUENCY_ROWS = 20, 64
#: Shingles indexed together; groups with more are searched in blocks of about this size.
BLOCK_SHINGLES = 1_000_000


def text_key() -> Column:
    """A hash that stands for the whole text, so that copies count once."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of each text, repeats included, and the first one of each text.

    A text with fewer than five words has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    words = find_words(lower_ascii(data), offsets)
    n_words = np.diff(words.first)
    count = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    return RangeHash.of(words.hash).between(start, start + np.repeat(np.minimum(n_words, SHINGLE_WORDS), count)), first


def _prefix(size: np.ndarray | int) -> np.ndarray | int:
    """How many of a set's shingles must include one that a partner has too."""
    return size - (size * PERCENT + 99) // 100 + 1


def shingle_sets(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, text_key, n_shingles, node, shingles)`` for every row of ``docs``, stored at ``path``.

    ``node`` is the hash of the set of shingles (null if it is empty), so that equal sets are one node.  The
    shingles are sorted 64-bit hashes, null where no other set can be similar.
    """
    texts = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("string").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, first = text_shingles(batch.column("text"))
            key = np.repeat(batch.column("text_key").to_numpy(), np.diff(first))
            part = shingles % np.uint64(COUNTED_PART) == 0
            yield pa.RecordBatch.from_arrays([pa.array(shingles[part].view(np.int64)), pa.array(key[part])],
                                             names=["shingle", "text_key"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, first = text_shingles(batch.column("text"))
            own = batch.column("own").to_numpy()
            sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
            nodes = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            open_sets = [s.tobytes() if len(s) and n < _prefix(len(s)) else None for s, n in zip(sets, own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(open_sets, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "node", "shingles"])

    alone = (texts.select("text_key", "text").mapInArrow(counted, "shingle long, text_key long").groupBy("shingle")
             .agg(F.min("text_key").alias("key"), F.max("text_key").alias("last")).where(F.col("key") == F.col("last"))
             .groupBy("key").agg(F.count(F.lit(1)).alias("own")))
    (texts.join(alone, same_key(F.col("text_key"), F.col("key")), "left")
     .select("doc_id", "text_key", "text", F.coalesce("own", F.lit(0)).alias("own"))
     .mapInArrow(collect, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, node long, shingles binary")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each of ``2 ** FREQUENCY_BITS`` hash values: a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in slices(batches, "shingles"):
            shingles = text_bytes(batch.column("shingles"))[0].view(np.uint64)
            total += np.bincount((shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            yield from _table_rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                             names=["part", "counts"])

    schema = "part int, counts binary"
    rows = (sets.select("shingles").mapInArrow(count, schema).repartition(FREQUENCY_ROWS, "part")
            .mapInArrow(add, schema).collect())
    table = np.zeros((FREQUENCY_ROWS, (1 << FREQUENCY_BITS) // FREQUENCY_ROWS), np.int64)
    for row in rows:
        table[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(table.ravel(), 0xFFFF).astype(np.uint16)


def _table_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = total.reshape(FREQUENCY_ROWS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FREQUENCY_ROWS, dtype=np.int32)),
                                      pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "counts"])


def _candidate_links(sets: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Edges ``(a, b)`` that connect all documents of fitting sizes with a rare shingle in common.

    A set of ``n`` shingles whose first common one has ``i`` rarer ones before it shares at most ``n - i``
    with its partner.  That bounds the partner's size from above: the set's reach.  Of the sets with
    a shingle, sorted by size, neighbours are connected if any smaller set reaches across the gap.  So
    a shingle adds no more edges than it has sets, and a frequent passage doesn't connect all texts that quote it.
    """
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            data, offsets = text_bytes(batch.column("shingles"))
            shingles, first = data.view(np.uint64), offsets // 8
            size = np.diff(first)
            doc = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((shingles, frequency[(shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)], doc))
            place = np.arange(len(order)) - first[doc]
            early = place < _prefix(size)[doc]
            token, of, place = shingles[order[early]], doc[early], place[early]
            n = size[of]
            reach = np.maximum(np.minimum(n * 100 // PERCENT, (n - place) * (100 + PERCENT) // PERCENT - n), n)
            order = np.lexsort((n, token))
            token, of, n, reach = token[order], of[order], n[order], reach[order]
            # Sets of this batch that are connected at a shingle become one row, and are tied to its first set.
            new = np.append(True, token[1:] != token[:-1])[:len(token)]
            far = np.maximum.accumulate(reach + (np.cumsum(new) << 40)) & ((1 << 40) - 1)
            new[1:] |= far[:-1] < n[1:]
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(new))[:len(begin)] - 1
            lead = np.repeat(of[begin], end - begin + 1)
            pairs = np.unique(np.stack([lead, of], 1)[lead != of], axis=0)
            node = batch.column("doc_id").to_numpy()
            head, tail = node[pairs[:, 0]], node[pairs[:, 1]]
            tie = mix(head.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + tail.view(np.uint64))
            zero = np.zeros(2 * len(tie), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([token[begin], tie, tie]).view(np.int64)), pa.array(np.concatenate([node[of[begin]], head, tail])),
                 pa.array(np.concatenate([n[begin], zero])), pa.array(np.concatenate([far[end], zero]))],
                names=["meet", "b", "low", "high"])

    by_size = Window.partitionBy("meet").orderBy("low", "b")
    reached = F.max("high").over(by_size.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("low")
    return (sets.select("doc_id", "shingles").mapInArrow(rare, "meet long, b long, low long, high long")
            .select(F.lag("b").over(by_size).alias("a"), "b", reached.alias("reached"))
            .where(F.col("reached") & (F.col("a") != F.col("b"))).select("a", "b").distinct())


class InvertedIndex:
    """Which documents hold each shingle, for a bounded block of documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        doc = np.repeat(np.arange(len(sets)), self.sizes)
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.shingles, begin = np.unique(every[order], return_index=True)
        self.docs, self.begin = doc[order], np.append(begin, len(order))
        self.postings = np.repeat(np.arange(len(self.shingles)), np.diff(self.begin)) * len(sets) + self.docs

    def search(self, wanted: np.ndarray, group: np.ndarray, own: int = -1) -> np.ndarray:
        """Documents similar to the set ``wanted``: at least one of every group that has any.

        ``group`` numbers the documents' groups; the group ``own`` is left out.
        """
        need = (len(wanted) * PERCENT + 99) // 100
        at = np.searchsorted(self.shingles, wanted)
        at = at[self.shingles[np.minimum(at, len(self.shingles) - 1)] == wanted]
        if len(at) < need:
            return at[:0]
        at = at[np.argsort(self.begin[at + 1] - self.begin[at], kind="stable")]
        # DivideSkip: whoever reaches the overlap is in one of the shortest lists; the others are only probed.
        short, long = at[:len(at) - need + 1], at[len(at) - need + 1:]
        size = self.begin[short + 1] - self.begin[short]
        read = self.docs[np.arange(size.sum()) + np.repeat(self.begin[short] - (np.cumsum(size) - size), size)]
        count = np.bincount(read, minlength=len(self.sizes))
        fits = (100 * self.sizes >= PERCENT * len(wanted)) & (PERCENT * self.sizes <= 100 * len(wanted))
        found = np.flatnonzero((count > 0) & fits & (group != own))
        found = found[np.argsort(-count[found], kind="stable")]
        # The most promising document of each group first: if it is similar, the others needn't be probed.
        best = np.zeros(len(found), bool)
        best[np.unique(group[found], return_index=True)[1]] = True
        similar = self._reach(wanted, found[best], count, long)
        rest = found[~best & ~np.isin(group[found], group[similar])]
        return np.concatenate([similar, self._reach(wanted, rest, count, long)])

    def _reach(self, wanted: np.ndarray, docs: np.ndarray, count: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Those of ``docs`` that are similar, after a binary search for each in the long lists."""
        similar = []
        for some in np.array_split(docs, max(1, len(docs) * len(long) // 1_000_000)):
            key = long[:, None] * len(self.sizes) + some
            place = np.minimum(np.searchsorted(self.postings, key), len(self.postings) - 1)
            common = count[some] + (self.postings[place] == key).sum(0)
            similar.append(some[100 * common >= PERCENT * (len(wanted) + self.sizes[some] - common)])
        return np.concatenate(similar)


def linked_groups(index: InvertedIndex, sets: list[np.ndarray]) -> np.ndarray:
    """The smallest member of each indexed set's group.

    Documents already known to be connected are not compared again.
    """
    group = np.arange(len(sets))
    for i, wanted in enumerate(sets):
        found = index.search(wanted, group, group[i])
        if len(found):
            joined = np.append(group[found], group[i])
            group[np.isin(group, joined)] = joined.min()
    return group


def _links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` whose components are those of all links, from a search of each group."""
    weighed = groups.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    total = weighed.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    # Large groups are split by set size: similar sets lie on the same level or on neighbouring ones.
    step = 1.0001 * math.log(100 / PERCENT)
    level = F.when(F.col("total") > BLOCK_SHINGLES, F.floor(F.log("n_shingles") / step)).otherwise(0).cast("int")
    levels = weighed.join(total, "component").withColumn("level", level)
    blocks = (levels.groupBy("component", "level")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    below = blocks.select("component", (F.col("level") + 1).alias("level"), F.col("blocks").alias("below"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A document is indexed in its own block and searched for in those before it and on the level below.
    here = F.transform(F.sequence(F.lit(0), F.col("own")), lambda b: F.struct(F.col("level").alias("level"), b.alias("block")))
    lower = F.transform(F.sequence(F.lit(1), F.col("below")),
                        lambda b: F.struct((F.col("level") - 1).alias("level"), (b - 1).alias("block")))
    placed = (levels.join(blocks, ["component", "level"]).join(below, ["component", "level"], "left").withColumn("own", own)
              .select("component", "node", F.col("level").alias("own_level"), "own",
                      F.inline(F.when(F.col("below").isNull(), here).otherwise(F.concat(here, lower)))))
    indexed = (F.col("own_level") == F.col("level")) & (F.col("own") == F.col("block"))
    dealt = (sets.select("doc_id", "shingles").join(placed, F.col("doc_id") == F.col("node"))
             .select("component", "level", "block", indexed.alias("indexed"), "doc_id", "shingles")
             .repartition("component", "level", "block")
             .sortWithinPartitions("component", "level", "block", F.desc("indexed"), "doc_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, index, group = None, [], [], None, None
        for batch in slices(batches, "shingles"):
            heads, tails = [], []

            def settle() -> None:
                nonlocal index, group
                if index is None and sets:
                    index = InvertedIndex(sets)
                    group = linked_groups(index, sets)
                    heads.extend(ids[g] for g in group)
                    tails.extend(ids)

            for *block, is_indexed, doc_id, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if block != key:
                    settle()
                    key, ids, sets, index = block, [], [], None
                wanted = np.frombuffer(shingles, np.uint64)
                if is_indexed:
                    ids.append(doc_id)
                    sets.append(wanted)
                    continue
                settle()
                if index is not None:
                    for other in index.search(wanted, group):
                        heads.append(ids[group[other]])
                        tails.append(doc_id)
            yield _edges(heads, tails)
        if index is None and sets:
            group = linked_groups(InvertedIndex(sets), sets)
            yield _edges([ids[g] for g in group], ids)

    return dealt.mapInArrow(search, "a long, b long").distinct()


def _edges(heads: list[int], tails: list[int]) -> pa.RecordBatch:
    a, b = np.array(heads, np.int64), np.array(tails, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def _grouped(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component)`` for every row; rows without words have no component."""
    small_batches(docs.sparkSession)
    spark = docs.sparkSession
    path = fresh_dir(spark, "similar")
    with shuffles_removed(spark):
        rows = shingle_sets(docs, f"{path}/sets")
        (rows.where(F.col("shingles").isNotNull()).select(F.col("node").alias("doc_id"), "n_shingles", "shingles")
         .dropDuplicates(["doc_id"]).write.parquet(f"{path}/open"))
        sets = spark.read.parquet(f"{path}/open")
        _candidate_links(sets, _frequencies(sets)).write.parquet(f"{path}/candidates")
        near = connected_components(spark.read.parquet(f"{path}/candidates"))
        _links(sets, near).write.parquet(f"{path}/links")
        found = connected_components(spark.read.parquet(f"{path}/links")).select(F.col("node").alias("linked"), F.col("component").alias("found"))
    return (rows.select("doc_id", "text_key", "n_shingles", "node").join(found, same_key(F.col("node"), F.col("linked")), "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("found", "node").alias("component")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document
    without words has no shingles and no links.  Every row is a document of its own, also if others
    share its id.  One without an id is linked like any other; its ``component_id`` is null if it
    leads to no id.  An empty table gives no rows.
    """
    rows = _grouped(docs)
    smallest = rows.groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("smallest"))
    return (rows.join(smallest, same_key(F.col("component"), F.col("of")), "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of similar ``docs``: the one with the smallest id, or any if none has an id.

    Rows without words are linked to nothing, so all of them stay.
    """
    rows = _grouped(docs).where(F.col("component").isNotNull())
    first = (rows.groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows")).groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "rows")).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"), F.col("first.rows").alias("first_rows")))
    path = fresh_dir(docs.sparkSession, "first") + "/rows"
    with shuffles_removed(docs.sparkSession):
        first.write.parquet(path)
    first = docs.sparkSession.read.parquet(path)
    chosen = (docs.withColumn("first_text", text_key())
              .join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("first_text") == F.col("first_key")), "left")
              .withColumn("no_words", ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")))
    once = chosen.where(F.col("no_words") | (F.col("first_rows") == 1)).select(docs.columns)
    # Rows that agree in id and text would all be the first of their group.
    repeated = chosen.where(~F.col("no_words") & (F.col("first_rows") > 1)).dropDuplicates(["doc_id", "first_text"]).select(docs.columns)
    return once.unionByName(repeated)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each stored document belongs to."""
    return similar_documents(load_table(spark, base_dir, "documents"))
