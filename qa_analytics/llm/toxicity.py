"""Toxicity scores from a factorization machine over hashed terms.

Terms are lower-case words and their first letters, hashed to 64 bits.  Besides
a weight per term, the model learns a short vector per term, and the product of two
vectors scores that pair, so that an insult counts for more beside a mention of a
group than either does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .textarrays import RangeHash, byte_values, find_words, lower_ascii, mix, slices, small_batches, text_bytes

#: Most labelled rows that the model is fitted on; a hash of the id picks them.
FIT_ROWS = 20_000
#: Terms that the model knows: first those that tell the two labels apart by themselves, best ones first, then
#: the most frequent others, which may do so in pairs.
TERMS = 2048
#: Labelled rows that must hold a term before it can be one of them.
LEAST_TERM_ROWS = 4
#: How far a term's toxic rows must lie from the number expected by chance (as in a chi-squared test).
LEAST_CONTRAST = 12.0
PREFIX_BYTES = 4
FACTORS = 8
#: Share of a row's terms that each training step leaves out.
DROPPED = 0.2
TABLE_BITS = 20


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, term)`` for every word and word start of each text, repeats included."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    words = find_words(data, offsets)
    start = np.minimum(words.start + PREFIX_BYTES, words.end)
    heads = mix(RangeHash.of(byte_values(data)).between(words.start, start) + np.uint64(1))
    return np.concatenate([words.doc, words.doc]), np.concatenate([words.hash, heads])


@dataclass
class FactorizationMachine:
    """Bias, weights and factors of the known terms, which are sorted by hash."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self):
        self._table = np.full(1 << TABLE_BITS, -1, np.int32)
        self._next = np.full(len(self.terms), -1, np.int32)  # further terms in the same slot
        for i, slot in enumerate(self._slot(self.terms).tolist()):
            self._next[i], self._table[slot] = self._table[slot], i

    @staticmethod
    def _slot(terms: np.ndarray) -> np.ndarray:
        return (terms >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def known(self, doc: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's distinct known terms, as ``(doc, index of the term)``."""
        at = self._table[self._slot(term)]
        pairs = []
        while len(rest := np.flatnonzero(at >= 0)):
            doc, term, at = doc[rest], term[rest], at[rest]
            same = self.terms[at] == term
            pairs.append(doc[same] * len(self.terms) + at[same])
            at = self._next[at]
        found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        return found // max(1, len(self.terms)), found % max(1, len(self.terms))

    def score(self, doc: np.ndarray, index: np.ndarray, n_docs: int) -> np.ndarray:
        """The probability of the label for each document."""
        linear = np.bincount(doc, self.weights[index], n_docs)
        pairs = np.zeros(n_docs)
        for column in self.factors.T:
            value = column[index]
            pairs += np.bincount(doc, value, n_docs) ** 2 - np.bincount(doc, value * value, n_docs)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def _train(rows: np.ndarray, terms: np.ndarray, label: np.ndarray, n_terms: int,
           steps: int = 1500, batch: int = 256, rate: float = 0.02, decay: float = 5e-3) -> tuple:
    """Adam on the logistic loss.  ``rows`` and ``terms`` list the known terms of each row."""
    rng = np.random.default_rng(7)
    bias, weights = np.zeros(1), np.zeros(n_terms)
    factors = rng.normal(0, 0.01, (n_terms, FACTORS))
    bias[0] = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    values = [bias, weights, factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    begin = np.searchsorted(rows, np.arange(len(label) + 1))
    step = 0
    while step < steps:
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = np.zeros((len(chosen), n_terms), np.float32)
            for i, r in enumerate(chosen):
                x[i, terms[begin[r]:begin[r + 1]]] = 1
            x *= rng.random(x.shape, np.float32) >= DROPPED  # so that a word counts without its other terms
            sums = x @ factors
            logit = bias[0] + x @ weights + 0.5 * (sums ** 2 - x @ factors ** 2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label[chosen]) / len(chosen)
            slope = [np.array([error.sum()]), x.T @ error + decay * weights / 10,
                     x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * factors + decay * factors]
            step += 1
            for v, g, m, s in zip(values, slope, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return bias[0], weights, factors


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn ``labels.toxic`` (0 or 1, by ``doc_id``) from the texts of ``docs``.

    At most ``FIT_ROWS`` labelled rows are used, so the sample, its known terms and the
    training fit into the driver whatever the size of the corpus.  Without labelled
    rows the model gives every text the same low score.
    """
    small_batches(docs.sparkSession)
    picked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    sample = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(picked), "doc_id"))  # FIT_ROWS rows of 16 bytes at most

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, term = text_terms(batch.column("text"))
            order = np.lexsort((term, doc))
            doc, term = doc[order], term[order]
            once = np.concatenate([[True], (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])])[:len(doc)]
            doc, term = doc[once], term[once]
            edge = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"),
                 pa.ListArray.from_arrays(edge, pa.array(term.view(np.int64)))], names=["doc_id", "toxic", "terms"])

    rows = sample.mapInArrow(extract, "doc_id long, toxic double, terms array<long>").persist()
    totals = rows.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, total = float(totals[0] or 0), totals[1]
    seen = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TERM_ROWS))
    expected = F.col("n") * F.lit(toxic / max(total, 1))
    contrast = F.pow(F.col("bad") - expected, 2) / (expected + 1)
    chosen = (seen.withColumn("contrast", F.when(contrast >= LEAST_CONTRAST, contrast))
              .orderBy(F.desc_nulls_last("contrast"), F.desc("n"), "term").limit(TERMS).select("term"))
    terms = np.sort(np.array([r["term"] for r in chosen.collect()], np.int64).view(np.uint64))
    kept = F.array_intersect("terms", F.lit([int(t) for t in terms.view(np.int64)]).cast("array<long>"))
    found = rows.select("doc_id", "toxic", kept.alias("terms")).orderBy("doc_id").toArrow()
    rows.unpersist()
    at = np.repeat(np.arange(found.num_rows), pc.list_value_length(found["terms"]).to_numpy())
    index = np.searchsorted(terms, pc.list_flatten(found["terms"]).to_numpy().view(np.uint64))
    if not toxic or not len(terms):
        return FactorizationMachine(terms, -5.0, np.zeros(len(terms)), np.zeros((len(terms), FACTORS)))
    label = found["toxic"].to_numpy()
    return FactorizationMachine(terms, *_train(at, index, label, len(terms)))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from the whole text (null: empty)."""
    small_batches(docs.sparkSession)
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, index = model.known(*text_terms(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(doc, index, batch.num_rows))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all stored documents; a fifth of the ids is held out of the fit."""
    docs, labels = (load_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
