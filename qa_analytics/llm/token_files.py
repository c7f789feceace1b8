"""Token ids in grammar-compressed blocks that can be decoded from any position.

Each block holds the ids of consecutive documents.  Re-Pair compression replaces
frequent pairs of neighbouring symbols by new symbols, again and again; the
block stores the rules, what each new symbol expands to in length, and the
remaining symbols.  With the expansion lengths, a reader finds the symbols of one
document without expanding the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import load_table
from .textarrays import slices, small_batches
from .tokens import END_ID, piece_encoder, tokenizer_path

#: Ids in a block, give or take one batch of documents.
BLOCK_TOKENS = 2_000_000
#: A pair must occur this often to be worth a rule.
LEAST_PAIRS = 16
#: Compression ends once a pass saves less than this share of the symbols.
LEAST_SAVED = 0.02
_SLOT_BITS = 18

BLOCK = ("part int, block int, vocabulary int, rules binary, expansion binary, symbols binary, "
         "doc_ids binary, known_ids binary, doc_tokens binary, n_tokens long")


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


def compress(ids: np.ndarray, vocabulary: int, least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Rules (rows of two symbols) and the symbols that remain.

    Symbol ``vocabulary + i`` stands for rule ``i``.  One pass makes rules of many
    frequent pairs at once; where chosen pairs overlap, the left one is replaced.
    """
    symbols, rules = ids.astype(np.uint64), [np.zeros((0, 2), np.uint32)]
    known = vocabulary
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        count = np.diff(np.append(edge, len(ordered)))
        often = np.flatnonzero(count >= least)
        often = often[np.argsort(count[often], kind="stable")]
        chosen = ordered[edge[often]]
        table = np.full(1 << _SLOT_BITS, -1, np.int64)
        table[_slot(chosen)] = np.arange(len(chosen))  # of pairs that share a slot, the most frequent stays
        chosen = chosen[np.sort(table[table >= 0])]
        if not len(chosen):
            break
        table[_slot(chosen)] = np.arange(len(chosen))
        rule = table[_slot(pairs)]
        hit = (rule >= 0) & (chosen[rule] == pairs)
        at = np.flatnonzero(hit)
        fresh = np.concatenate([[True], np.diff(at) > 1])
        run = at[fresh][np.cumsum(fresh) - 1]
        at = at[(at - run) % 2 == 0]
        if len(at) < LEAST_SAVED * len(symbols):
            break
        symbols[at] = np.uint64(known) + rule[at].astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        known += len(chosen)
    return np.concatenate(rules), symbols.astype(np.uint32)


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    length = np.ones(vocabulary + len(rules), np.uint32)
    todo = np.arange(len(rules))
    ready = np.concatenate([np.ones(vocabulary, bool), np.zeros(len(rules), bool)])
    while len(todo):
        now = ready[rules[todo]].all(1)
        length[vocabulary + todo[now]] = length[rules[todo[now]]].sum(1)
        ready[vocabulary + todo[now]] = True
        todo = todo[~now]
    return length[vocabulary:]


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while len(at := np.flatnonzero(symbols >= vocabulary)):
        width = np.ones(len(symbols), np.int64)
        width[at] = 2
        place = np.cumsum(width) - width
        wider = np.repeat(symbols, width)
        pair = rules[symbols[at] - vocabulary]
        wider[place[at]], wider[place[at] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider
    return symbols


def decode_range(block: dict, start: int, length: int) -> np.ndarray:
    """``length`` ids of a block from position ``start`` on, expanding only what covers them."""
    rules = np.frombuffer(block["rules"], np.uint32).reshape(-1, 2)
    symbols, base = np.frombuffer(block["symbols"], np.uint32), block["vocabulary"]
    width = np.ones(len(symbols), np.int64)
    new = symbols >= base
    width[new] = np.frombuffer(block["expansion"], np.uint32)[symbols[new] - base]
    end = np.cumsum(width)
    first, last = np.searchsorted(end, start, "right"), np.searchsorted(end, start + length, "left")
    ids = expand(symbols[first:last + 1], rules, base)
    skip = start - (int(end[first - 1]) if first else 0)
    return ids[skip:skip + length]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write all texts' ids, each closed by an end id, as compressed blocks under ``path``.

    Blocks follow ``doc_id``: by ``part``, then ``block``.  ``docs`` needs ``doc_id``
    and ``text`` (null: empty); other columns are ignored, null ids come first and
    repeated rows are written as often as they occur.  An empty table gives files without rows.
    """
    small_batches(docs.sparkSession)
    end = np.array([END_ID], "<u4").tobytes()

    def close(number: int, doc_ids: list, ids: list[bytes], vocabulary: int) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(ids), np.uint32)
        rules, symbols = compress(data, vocabulary)
        row = {"part": TaskContext.get().partitionId(), "block": number, "vocabulary": vocabulary,
               "rules": rules.tobytes(), "expansion": expansion_lengths(rules, vocabulary).tobytes(),
               "symbols": symbols.tobytes(),
               "doc_ids": np.array([x or 0 for x in doc_ids], np.int64).tobytes(),
               "known_ids": np.array([x is not None for x in doc_ids], bool).tobytes(),
               "doc_tokens": np.array([len(x) // 4 for x in ids], np.uint32).tobytes(), "n_tokens": len(data)}
        types = [pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * 6, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, held, number, coder = [], [], 0, 0, piece_encoder(tokenizer)
        for batch in slices(batches, "text"):
            new = [x + end for x in coder.encode(batch.column("text").to_pylist())]
            doc_ids += batch.column("doc_id").to_pylist()
            ids += new
            held += sum(map(len, new)) // 4
            if held >= block_tokens:
                yield close(number, doc_ids, ids, coder.vocabulary)
                doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield close(number, doc_ids, ids, coder.vocabulary)

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, BLOCK)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document: its little-endian 32-bit ids and how many precede them."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = (blocks.select("part", "block", "n_tokens")
              .withColumn("base", F.sum("n_tokens").over(Window.orderBy("part", "block")) - F.col("n_tokens"))
              .drop("n_tokens"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], np.uint32), rules, row["vocabulary"]).tobytes()
                total = np.frombuffer(row["doc_tokens"], np.uint32).astype(np.int64)
                start = np.cumsum(total) - total
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], np.int64),
                                   mask=~np.frombuffer(row["known_ids"], bool))
                for at in range(0, len(total), 1000):
                    to = min(at + 1000, len(total))
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[at:to], pa.array(start[at:to] + row["base"]),
                         pa.array([ids[4 * a:4 * (a + n)] for a, n in zip(start[at:to], total[at:to])], pa.binary())],
                        names=["doc_id", "start", "ids"])

    return blocks.join(before, ["part", "block"]).mapInArrow(unpack, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all stored documents as token files, read them back and give each one's checksum."""
    path = fresh_dir(spark, "tokens") + "/blocks"
    write_token_files(load_table(spark, base_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
