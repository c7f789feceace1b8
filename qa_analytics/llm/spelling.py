"""Group spelling variants: words that differ by one letter from a much more frequent word.

The letters of a word, each numbered among its equals (``e1``, ``e2``), are a binary vector,
and one edit changes at most two places of it.  PartEnum turns that bound into an equi-join:
the vector is cut into ``PARTS`` parts, and every choice of all but two parts is a signature, one
of which must agree.  One edit also leaves the first or the last half of a word as it was, which goes
into the signature, so that words with the same letters in another order rarely meet.
The words that meet are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import load_table

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form must be so many times as frequent as its variant.
LEAST_RATIO = 2
#: Places in which the letter vectors of two near words can differ, and the parts they are cut into.
DISTANCE, PARTS = 2, 4

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of at least ``LEAST_LENGTH`` Latin letters in the texts, with A-Z in lower case."""
    low = F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(low, F.lit(f"[a-z\\u00C0-\\u00FF]{{{LEAST_LENGTH},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def signatures(word: str) -> Iterator[tuple[int, int, list[int]]]:
    """``(half, signature, earlier)`` of a word.

    Two words within one edit share the signature of some choice of parts, with ``half`` half the
    length of the shorter one.  They may share several; it is the first one if they have nothing
    of ``earlier`` in common.
    """
    parts = [[str(i)] for i in range(PARTS)]
    letters = sorted(word)
    for i, letter in enumerate(letters):
        parts[(ord(letter) + i - letters.index(letter)) % PARTS].append(letter)
    hashed = [xxhash.xxh64_intdigest("".join(p)) for p in parts]
    for half in {len(word) // 2, (len(word) - 1) // 2}:
        first, last = (xxhash.xxh64_intdigest(f"{side}{half} {text}") for side, text in (("<", word[:half]), (">", word[-half:])))
        for kept in combinations(range(PARTS), PARTS - DISTANCE):
            earlier = [hashed[i] for i in range(kept[-1]) if i not in kept]
            for end, other in ((first, []), (last, [first])):
                key = xxhash.xxh64_intdigest(repr((end, [hashed[i] for i in kept])))
                yield half, key - (1 << 63), [h - (1 << 63) for h in earlier + other]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: all pairs of the distinct ``words (word, n)`` within one edit, both ways round."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = [(word, n, *s) for word, n in zip(*(c.to_pylist() for c in batch.slice(at, 2000).columns)) for s in signatures(word)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())))], names=["word", "n", "half", "signature", "earlier"])

    signed = words.select("word", "n").mapInArrow(sign, "word string, n long, half int, signature long, earlier array<long>")
    # A word has up to 24 signatures, which Spark's estimate of the table's size does not know of; it would broadcast them.
    a, b = signed.alias("a"), signed.hint("merge").alias("b")
    shorter = F.least(F.length("a.word"), F.length("b.word"))
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
                   & (F.col("a.half") == F.floor(shorter / 2)) & (F.col("b.half") == F.col("a.half"))
                   & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
                   & ~F.arrays_overlap("a.earlier", "b.earlier") & (F.levenshtein("a.word", "b.word", 1) == 1))
    way = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"),
                                F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
    return pairs.select(F.inline(F.array(way("a", "b"), way("b", "a"))))


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """``(word, root)`` for words that have a form: the end of the chain of forms.

    A form is at least twice as frequent as its variant, so chains are short and never close;
    each round doubles the steps that are behind.
    """
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")).write.parquet(f"{path}/roots-0")
    roots, done = spark.read.parquet(f"{path}/roots-0"), 0
    while not roots.where("open").isEmpty():
        done += 1
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("further"))
        (roots.join(ahead, F.col("root") == F.col("at"), "left")
         .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open"))
         .write.parquet(f"{path}/roots-{done}"))
        roots = spark.read.parquet(f"{path}/roots-{done}")
    return roots.select("word", "root")


def spelling_forms(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word that is long and frequent enough.

    ``words`` has one row per occurrence, in a column ``word``; others are ignored.  ``n`` counts the
    occurrences and ``n_near`` the words within one edit: one letter more, less or replaced.
    ``form`` is the most frequent of those (the first in code-point order if several are), unless it is
    less than ``LEAST_RATIO`` times as frequent; ``root`` is the end of the chain of forms, the word
    itself if it has none.  Null words are left out, and no words give no rows.
    """
    spark, path = words.sparkSession, fresh_dir(words.sparkSession, "spelling")
    (words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
     .where(F.col("n") >= LEAST_COUNT).write.parquet(f"{path}/words"))
    known = spark.read.parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form")))
    near_words(known).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    form_n = -F.col("best.minus")
    forms = near.where(form_n >= LEAST_RATIO * F.col("n")).select("word", F.col("best.form").alias("form"), form_n.alias("form_n"))
    return (known.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left")
            .join(_roots(forms, path), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of the stored documents."""
    return spelling_forms(text_words(load_table(spark, base_dir, "documents")))
