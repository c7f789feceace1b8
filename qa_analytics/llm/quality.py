"""Quality rules: fixed base rules, then robust outliers per language and source.

Each document has a vector of text statistics.  For each language and source, the
minimum-covariance-determinant estimate takes mean and covariance from the half of the
documents that lie closest together, so that bad documents do not widen the
limits that are to reject them.  Several starts compete: all documents around their medians, and the half of
them below or above the median of each statistic, of which one is free of junk that lies to one side.  The start whose
half has the covariance with the smallest determinant wins.  Documents with equal statistics count once there.  The fewer documents a group has, the more its estimate is drawn
towards that of its language, and this one towards that of the corpus.  Documents far from the
mean by Mahalanobis distance go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import load_table
from .textarrays import RangeHash, byte_values, find_words, mix, slices, small_batches, text_bytes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
#: Share of a group that the estimate is taken from, how often that share is chosen anew from every start, and from the best.
CORE_SHARE, START_STEPS, STEPS = 0.5, 2, 3
#: Most that chance adds to a squared distance, so that of many equal documents only a share is in the core.
TIE = 1e-6
#: The wider group counts as this many documents beside a group's own; beside the corpus stand usual variances.
WIDER_ROWS, USUAL_VARIANCE = 50, (0.8, 0.01, 0.001, 0.002, 0.002)
#: Stands for all sources, or all languages.
EVERY = "\x01"
#: Squared distance beyond which a document is rejected: about one in ten million
#: of a normal population with five statistics.  Distances are scaled to such a population first.
MOST_DISTANCE = 40.0
#: Squared distances that a quarter and half of a normal population stay below.
NORMAL_QUARTER, NORMAL_HALF = 2.67, 4.35
#: Most that is added to the variance of each statistic.  Corpora in which it varies less add only what it varies;
#: this many documents' worth of the values here stands in where a corpus is too small to tell.
MOST_FLOOR, FLOOR_ROWS = (0.05, 0.01, 0.001, 0.002, 0.002), 50
STATISTICS = ("x0", "x1", "x2", "x3", "x4")
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _per_doc(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The five columns of ``COUNTS`` for each text (null: zeros)."""
    data, offsets = text_bytes(column)
    docs = len(offsets) - 1
    words = find_words(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    chars = _per_doc((np.cumsum(inside[:-1]) > 0) & (data & 0xC0 != 0x80), offsets)
    symbols = _per_doc(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), offsets)

    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    lines = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    doc = np.repeat(np.arange(docs), lines)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    doc, start, end = doc[full], start[full], end[full]
    line = mix(RangeHash.of(byte_values(data)).between(start, end) + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    first = np.unique(line, return_index=True)[1]
    repeated = np.ones(len(line), bool)
    repeated[first] = False
    dup_lines = np.bincount(doc[repeated], minlength=docs)

    grams = RangeHash.of(words.hash).grams(REPEAT_WINDOW)
    covered = np.zeros(len(words.hash) + 1, np.int64)
    if len(grams):
        at = np.flatnonzero(words.doc[REPEAT_WINDOW - 1:] == words.doc[:len(words.doc) - REPEAT_WINDOW + 1])
        at = at[at < len(grams)]
        key = mix(grams[at] + words.doc[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        ordered = np.sort(key)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            hit = at[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
            covered[hit] += 1
            np.subtract.at(covered, hit + REPEAT_WINDOW, 1)
    repeat_words = _per_doc(np.cumsum(covered[:-1]) > 0, words.first)
    return [np.diff(words.first), chars, symbols, dup_lines, repeat_words]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``STATISTICS`` from ``centre`` under ``inverse``."""
    apart = [F.col(x) - F.col("centre")[i] for i, x in enumerate(STATISTICS)]
    return sum((apart[i] * apart[j] * F.col("inverse")[i * 5 + j] for i in range(5) for j in range(5)), F.lit(0.0))


def _floors(rows: DataFrame) -> list[float]:
    """What keeps covariances invertible: per statistic, its mean squared deviation from the median, within ``MOST_FLOOR``."""
    medians = rows.agg(*[F.percentile_approx(x, 0.5) for x in STATISTICS]).first()
    n, *spread = rows.agg(F.count(F.lit(1)), *[F.avg(F.pow(F.col(x) - F.lit(m), 2)) for x, m in zip(STATISTICS, medians)]).first()
    return [min(most, (n * (own or 0.0) + FLOOR_ROWS * most) / (n + FLOOR_ROWS)) for own, most in zip(spread, MOST_FLOOR)]


def _starts(rows: DataFrame, keys: list[str], floors: list[float], path: str) -> DataFrame:
    """Per group and ``start``: a centre and an inverse covariance to begin with."""
    middle = lambda x: F.percentile_approx(x, 0.5)
    rows.groupBy(*keys).agg(F.array(*map(middle, STATISTICS)).alias("medians")).write.parquet(path)
    medians = rows.sparkSession.read.parquet(path)
    near = rows.join(medians, keys)
    weights = [1 / (F.pow(1.4826 * middle(F.abs(F.col(x) - F.col("medians")[i])), 2) + floors[i])
               for i, x in enumerate(STATISTICS)]
    inverse = F.array(*[weights[i] if i == j else F.lit(0.0) for i in range(5) for j in range(5)])
    every = near.groupBy(*keys).agg(F.lit("all").alias("start"), F.first("medians").alias("centre"), inverse.alias("inverse"))
    sides = [F.when(side, F.lit(f"{x} {name}")) for i, x in enumerate(STATISTICS) for name, side in (
        ("low", F.col(x) <= F.col("medians")[i]), ("high", F.col(x) >= F.col("medians")[i]))]
    halves = near.select(*keys, *STATISTICS, F.explode(F.array_compact(F.array(*sides))).alias("start"))
    return every.unionByName(_estimates(halves, [*keys, "start"], floors).drop("n", "volume"))


def _measured(rows: DataFrame, fits: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their distance from each of the estimates that ``fits`` lists for their group."""
    # Estimates of a group travel in one row, so that rows multiply only after the join.
    return (rows.join(fits, keys).select(*keys, *STATISTICS, "chance", F.inline("fits"))
            .withColumn("distance", _distance() + TIE * F.col("chance")))


def _estimates(rows: DataFrame, keys: list[str], floors: list[float]) -> DataFrame:
    """Per group: its size, mean, inverse covariance and log determinant, from sums that combine before the shuffle."""
    pairs = [(i, j) for i in range(5) for j in range(i, 5)]
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(x) for x in STATISTICS]).alias("centre"),
        F.array(*[F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs]).alias("spread"))

    def invert(batches: Iterator) -> Iterator:
        for frame in batches:
            inverses, volumes = [], []
            for spread in frame.pop("spread"):
                matrix = np.zeros((5, 5))
                for (i, j), v in zip(pairs, spread):
                    matrix[i, j] = matrix[j, i] = v
                inverses.append(np.linalg.inv(matrix + np.diag(floors)).ravel())
                volumes.append(np.linalg.slogdet(matrix + np.diag(floors))[1])
            yield frame.assign(inverse=inverses, volume=volumes)

    schema = ", ".join(f"{k} string" for k in keys) + ", n long, centre array<double>, inverse array<double>, volume double"
    return sums.mapInPandas(invert, schema)


def _drawn_together(fits: DataFrame, floors: list[float]) -> DataFrame:
    """``fits`` of languages with a source, each mixed with that of its language and of the corpus."""
    def mixed(n: int, centre: np.ndarray, inverse: np.ndarray, middle: float, wider: tuple) -> tuple:
        # The core's covariance is too small by a factor that the median distance shows.
        spread = (np.linalg.inv(np.reshape(inverse, (5, 5))) - np.diag(floors)) * max(middle / NORMAL_HALF, 1.0)
        share = n / (n + WIDER_ROWS)
        return share * np.array(centre) + (1 - share) * wider[0], share * spread + (1 - share) * wider[1]

    parts = ["size", "centre", "inverse", "middle"]
    every = fits.where(F.col("group_lang") == EVERY).select(*parts).first()
    corpus = mixed(*every, (np.array(every["centre"]), np.diag(USUAL_VARIANCE))) if every else None

    def mix_all(batches: Iterator) -> Iterator:
        for frame in batches:
            both = [mixed(*own, mixed(*wide, corpus)) for own, wide in zip(
                frame[parts].itertuples(index=False), frame[[f"wide_{x}" for x in parts]].itertuples(index=False))]
            yield frame[["group_lang", "group_source"]].assign(
                centre=[c for c, _ in both], inverse=[np.linalg.inv(s + np.diag(floors)).ravel() for _, s in both])

    languages = (fits.where((F.col("group_source") == EVERY) & (F.col("group_lang") != EVERY))
                 .select("group_lang", *[F.col(x).alias(f"wide_{x}") for x in parts]))
    return (fits.where(F.col("group_source") != EVERY).join(languages, "group_lang")
            .mapInPandas(mix_all, "group_lang string, group_source string, centre array<double>, inverse array<double>"))


def _tail(judged: DataFrame) -> float:
    """How much wider than normal the distances are spread, from their lower half, which junk hardly reaches."""
    quarter, half = judged.agg(F.percentile_approx("distance", [0.25, 0.5])).first()[0] or (0.0, 0.0)
    wider = half / quarter / (NORMAL_HALF / NORMAL_QUARTER) if quarter > 0 else 1.0
    return max(1.0, wider) * max(1.0, half / NORMAL_HALF)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source, counts, base_failed, distance, kept)`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` (null: empty), ``lang`` and ``source``; null languages and
    sources form groups of their own and other columns are ignored.  ``distance``
    is null in groups where no document passes the base rules.
    """
    small_batches(docs.sparkSession)
    spark = docs.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "lang", "source", *(c.split()[0] for c in COUNTS.split(", "))]
        for batch in slices(batches, "text"):
            counts = [pa.array(c.astype(np.int64)) for c in text_counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), *counts], names=names)

    path = fresh_dir(spark, "quality")
    text = F.col("text").cast("string").alias("text")
    counted = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), text)
    counted = counted.mapInArrow(measure, f"doc_id long, lang string, source string, {COUNTS}")
    words = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    (counted.withColumns({
        "base_failed": failed, "x0": F.log1p("n_words"), "x1": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "x2": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "x3": F.log1p("n_dup_lines") / F.log1p(words), "x4": F.sqrt(F.col("n_repeat_words") / words),
        "group_lang": F.coalesce("lang", F.lit("\x00")), "group_source": F.coalesce("source", F.lit("\x00")),
        "chance": F.rand(1)})
     .write.parquet(f"{path}/rows"))
    rows, keys = spark.read.parquet(f"{path}/rows"), ["group_lang", "group_source"]
    passed = rows.where(~F.col("base_failed"))
    floors = _floors(passed)
    groups = F.array(*[F.struct(lang.alias("group_lang"), source.alias("group_source")) for lang, source in (
        (F.col("group_lang"), F.col("group_source")), (F.col("group_lang"), F.lit(EVERY)), (F.lit(EVERY), F.lit(EVERY)))])
    (passed.select(*STATISTICS, "chance", F.inline(groups)).groupBy(*keys, *STATISTICS).agg(F.min("chance").alias("chance"))
     .write.parquet(f"{path}/passed"))
    passed = spark.read.parquet(f"{path}/passed")
    estimate = F.struct("start", "centre", "inverse")
    fits = _starts(passed, keys, floors, f"{path}/medians").groupBy(*keys).agg(F.collect_list(estimate).alias("fits"))
    for step in range(START_STEPS + STEPS):
        fits.write.parquet(f"{path}/fits{step}")
        found = spark.read.parquet(f"{path}/fits{step}")
        limits = (_measured(passed, found, keys).groupBy(*keys, "start")
                  .agg(F.percentile_approx("distance", CORE_SHARE).alias("middle"), F.count(F.lit(1)).alias("size")))
        (found.select(*keys, F.inline("fits")).join(limits, [*keys, "start"]).groupBy(*keys)
         .agg(F.collect_list(F.struct("start", "centre", "inverse", "middle", "size")).alias("fits")).write.parquet(f"{path}/limits{step}"))
        found = spark.read.parquet(f"{path}/limits{step}")
        core = _measured(passed, found, keys).where(F.col("distance") <= F.col("middle"))
        best = F.array(F.min_by(estimate, F.struct("volume", "start"))) if step == START_STEPS - 1 else F.collect_list(estimate)
        fits = _estimates(core, [*keys, "start"], floors).groupBy(*keys).agg(best.alias("fits"))
    _drawn_together(found.select(*keys, F.inline("fits")), floors).write.parquet(f"{path}/groups")
    judged = rows.join(spark.read.parquet(f"{path}/groups"), keys, "left").withColumn("distance", _distance())
    judged = judged.withColumn("distance", F.col("distance") / _tail(judged.where(~F.col("base_failed")).dropDuplicates([*keys, *STATISTICS])))
    return judged.select("doc_id", "lang", "source", *(c.split()[0] for c in COUNTS.split(", ")), "base_failed", "distance",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= MOST_DISTANCE, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every stored document."""
    return quality_verdicts(load_table(spark, base_dir, "documents"))
