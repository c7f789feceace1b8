"""Language identification that fuses text, markup, address and host evidence.

For each document and language, log probabilities are added up:

* the text, under a model of byte triples per language;
* the language that the markup declares, which is usually but not always right;
* the country suffix of the address, where it has one;
* the language mix of the host, smoothed towards the mix of its suffix, which is
  smoothed towards that of the corpus.

The host mixes come from grouped sums over all documents.

These add up to a best language for any text.  Whether the text is in a known language at all
shows in the mean log probability of its triples of letters and blanks, each taken from the language
that it is most likely in: the mean must be about as high as in texts that declare a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir
from ..sources.tables import load_table
from .textarrays import lower_ascii, slices, small_batches, text_bytes

#: Rows of the whole table that must declare a language for it to be told apart at all.
LEAST_ROWS = 5
#: How often a declared language is right, and a country suffix names the language.
DECLARED_TRUST, SUFFIX_TRUST = 0.9, 0.7
#: Rows of the wider group that a host's or suffix's own rows are smoothed with.
SMOOTHING = 20.0
#: Byte triples overlap, so each counts as a third of an independent observation.
TRIPLE_WEIGHT = 1 / 3
LEAST_CONFIDENCE = 0.5
#: Standard deviations that a text's mean log probability may lie below that of texts with a declared language.
MOST_BELOW = 8.0
_BITS = 16
_PLAIN = np.zeros(256, bool)
_PLAIN[[0x20, *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte triples of each text, one after another, how many each text has, and which are all letters and blanks."""
    data, offsets = text_bytes(column)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64), np.zeros(0, bool)
    low = lower_ascii(data)
    # Accented Latin capitals differ from their small letters in the second byte.
    low[1:] += ((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)).astype(np.uint8) * np.uint8(32)
    low = low.astype(np.uint32)
    code = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(32 - _BITS)
    inside = np.ones(len(code) + 2, bool)
    inside[np.maximum(offsets[1:] - 1, 0)] = False
    inside[np.maximum(offsets[1:] - 2, 0)] = False
    inside = inside[:len(code)]
    plain = _PLAIN[data]
    return code[inside], np.maximum(np.diff(offsets) - 2, 0), (plain[:-2] & plain[1:-1] & plain[2:])[inside]


def fit_text_model(docs: DataFrame, declared: Column) -> tuple[list[str], np.ndarray, tuple[float, float, float]]:
    """Languages, the log probability of each byte triple in each of them, and what is usual there.

    Usual are three figures: the mean log probability of a text's triples, each in its likeliest language,
    its variance between texts, and the variance that a text of one triple has besides.

    Fitted on all rows that declare a language.
    """
    labelled = docs.select(F.col("text").cast("string").alias("text"), declared.alias("declared"))
    sizes = labelled.where(F.col("declared").isNotNull()).groupBy("declared").count().where(F.col("count") >= LEAST_ROWS)
    names = [r["declared"] for r in sizes.orderBy(F.desc("count"), "declared").collect()]
    if not names:
        return ["und"], np.full((1 << _BITS, 1), -_BITS * np.log(2), np.float32), (-np.inf, 1.0, 1.0)
    known, column = labelled.where(F.col("declared").isin(names)), {n: i for i, n in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in slices(batches, "text"):
            code, n, _ = _triples(batch.column("text"))
            language = np.array([column[x] for x in batch.column("declared").to_pylist()], np.int32)
            of = np.repeat(language, n)
            for i in np.unique(language).tolist():
                have = sums.setdefault(i, np.zeros(1 << _BITS, np.int64))
                have += np.bincount(code[of == i], minlength=1 << _BITS)
        for i, have in sums.items():
            at = np.flatnonzero(have)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i, np.int32)), pa.array(at.astype(np.int32)),
                                              pa.array(have[at])], names=["language", "code", "n"])

    found = (known.mapInArrow(count, "language int, code int, n long")
             .groupBy("language", "code").agg(F.sum("n").alias("n")))
    counts, kept = np.full((1 << _BITS, len(names)), 0.1), found.toPandas()
    counts[kept["code"].to_numpy(np.int64), kept["language"].to_numpy(np.int64)] += kept["n"].to_numpy(np.int64)
    chances = counts / counts.sum(axis=0)
    model = np.log(chances)
    best = model.max(axis=1, keepdims=True)
    within = float((chances * (best - (chances * best).sum(axis=0)) ** 2).sum(axis=0).mean() / TRIPLE_WEIGHT)
    low, middle, high = _mean_quartiles(known, counts, model, column) or (-np.inf,) * 3
    between = ((high - low) / 1.349) ** 2 if np.isfinite(middle) else 1.0
    return names, model.astype(np.float32), (middle, between, within)


def _mean_quartiles(known: DataFrame, counts: np.ndarray, model: np.ndarray, column: dict[str, int]) -> list[float] | None:
    """Quartiles of the mean log probability of the texts of ``known``, each left out of the counts of its language."""
    totals = counts.sum(axis=0)
    others = np.stack([np.delete(model, i, axis=1).max(axis=1, initial=-np.inf) for i in range(len(totals))], axis=1).astype(np.float32)
    counts = counts.astype(np.float32)

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            code, n, plain = _triples(batch.column("text"))
            doc = np.repeat(np.arange(len(n)), n)
            language = np.array([column[x] for x in batch.column("declared").to_pylist()])
            _, which, own = np.unique(doc << _BITS | code, return_inverse=True, return_counts=True)
            rest = np.maximum(counts[code, language[doc]] - own[which], 0.1)
            score = np.maximum(np.log(rest / np.maximum(totals[language] - n, 1)[doc]), others[code, language[doc]])
            size = np.bincount(doc[plain], minlength=len(n))
            mean = np.bincount(doc[plain], score[plain], len(n)) / np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays([pa.array(mean[size > 0])], names=["mean"])

    return (known.mapInArrow(means, "mean double")
            .agg(F.percentile_approx("mean", [0.25, 0.5, 0.75])).first()[0])


def _with_text_scores(docs: DataFrame, model: np.ndarray, usual: tuple[float, float, float]) -> DataFrame:
    """``docs`` with ``_text_scores``, per language the log likelihood of the whole text, and ``_familiar``.

    A text is familiar if its triples are about as likely as ``usual``, or if it has none of letters.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            code, n, plain = _triples(batch.column("_text"))
            sums = np.zeros((len(n), model.shape[1]))
            full = np.flatnonzero(n)
            if len(full):
                starts = (np.cumsum(n) - n)[full]
                for i in range(model.shape[1]):
                    sums[full, i] = np.add.reduceat(model[:, i][code], starts, dtype=np.float64)
            scores = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, model.shape[1], dtype=np.int32),
                                              pa.array((sums * TRIPLE_WEIGHT).ravel()))
            doc = np.repeat(np.arange(len(n)), n)[plain]
            size = np.bincount(doc, minlength=len(n))
            mean = np.bincount(doc, best[code[plain]], len(n)) / np.maximum(size, 1)
            least = middle - MOST_BELOW * np.sqrt(between + within / np.maximum(size, 1))
            familiar = pa.array((mean >= least) | (size == 0))
            arrays = [batch.column(i) for i, f in enumerate(batch.schema) if f.name != "_text"]
            names = [f.name for f in batch.schema if f.name != "_text"]
            yield pa.RecordBatch.from_arrays([*arrays, scores, familiar], names=[*names, "_text_scores", "_familiar"])

    model, best = np.asfortranarray(model), model.max(axis=1)
    middle, between, within = usual
    given = docs.withColumn("_text", F.col("text").cast("string"))
    schema = T.StructType([*docs.schema.fields, T.StructField("_text_scores", T.ArrayType(T.DoubleType())),
                           T.StructField("_familiar", T.BooleanType())])
    return given.mapInArrow(score, schema)


def _log_vector(names: list[str], given: Column, trust: float) -> Column:
    """Per language, the log probability of the label ``given`` (null or unknown: no evidence)."""
    wrong = (1 - trust) / max(1, len(names) - 1)
    return F.when(given.isin(names), F.array(*[
        F.when(given == n, F.lit(float(np.log(trust)))).otherwise(F.lit(float(np.log(wrong)))) for n in names])) \
        .otherwise(F.array(*[F.lit(0.0)] * len(names)))


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _host_priors(found: DataFrame, languages: int) -> DataFrame:
    """``(_host, _prior)``: log language mix per host, smoothed by suffix and corpus."""
    counts = found.groupBy("_host", "_suffix").agg(*[
        F.count(F.when(F.col("_guess") == i, 1)).alias(f"n{i}") for i in range(languages)])
    one = [F.sum(f"n{i}").alias(f"c{i}") for i in range(languages)]
    corpus = counts.agg(*one).first()
    total = sum(corpus[i] or 0 for i in range(languages))
    base = [((corpus[i] or 0) + 1) / (total + languages) for i in range(languages)]
    by_suffix = counts.groupBy("_suffix").agg(*one)
    seen = sum((F.col(f"c{i}") for i in range(1, languages)), F.col("c0"))
    by_suffix = by_suffix.select("_suffix", *[
        ((F.col(f"c{i}") + SMOOTHING * base[i]) / (seen + SMOOTHING)).alias(f"p{i}") for i in range(languages)])
    own = sum((F.col(f"n{i}") for i in range(1, languages)), F.col("n0"))
    return counts.join(by_suffix, "_suffix").select("_host", F.array(*[
        F.log((F.col(f"n{i}") + SMOOTHING * F.col(f"p{i}")) / (own + SMOOTHING)) for i in range(languages)]).alias("_prior"))


def identify_languages(docs: DataFrame, declared: str | None = "lang", host: str | None = "source") -> DataFrame:
    """``docs`` with ``language``, ``confidence`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``.  ``declared`` names the column with the
    markup's language (``en`` or ``en-GB``) and ``host`` the one with the host name, whose
    last label is the address suffix; null values give no evidence.  A document is
    rejected (``kept`` false) if no language reaches ``LEAST_CONFIDENCE``, and has no language at
    all if its text has no letter or is unlike the texts of every known language.  Columns of the three result names are replaced.
    Repeated rows each count as evidence on their host; an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    spark = docs.sparkSession
    tag = F.lower(F.regexp_extract(F.col(declared).cast("string"), r"^\s*([A-Za-z]{2,8})", 1)) if declared else F.lit("")
    tag = F.when(tag != "", tag)
    address = F.coalesce(F.lower(F.col(host).cast("string")), F.lit("")) if host else F.lit("")
    suffix = F.regexp_extract(address, r"\.([a-z]+)$", 1)
    names, model, usual = fit_text_model(docs, tag)
    # The given columns travel in one struct, apart from the evidence, whose names they may share.
    extra = [tag.alias("_tag"), address.alias("_host"), suffix.alias("_suffix")]
    row = F.struct(*[c for c in docs.columns if c not in ("language", "confidence", "kept")]).alias("_row")

    def scored(wanted: DataFrame) -> DataFrame:
        marks = _log_vector(names, F.col("_tag"), DECLARED_TRUST)
        places = _log_vector(names, F.col("_suffix"), SUFFIX_TRUST)
        add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
        return _with_text_scores(wanted, model, usual).withColumn("_scores", add(add(F.col("_text_scores"), marks), places))

    path = fresh_dir(spark, "language") + "/priors"
    light = docs.select("text", *extra)
    # A missing host is no host: it says nothing about the others without one.
    counted = scored(light).where(F.col("_familiar") & (F.col("_host") != "")).select("_host", "_suffix", _best(F.col("_scores")).alias("_guess"))
    _host_priors(counted, len(names)).write.parquet(path)
    priors = spark.read.parquet(path).withColumnRenamed("_host", "_prior_host")
    found = (scored(docs.select(row, "text", *extra))
             .join(priors, F.col("_host") == F.col("_prior_host"), "left")
             .withColumn("_scores", F.zip_with("_scores", F.coalesce("_prior", F.array(*[F.lit(0.0)] * len(names))),
                                               lambda x, y: x + y)))
    top = F.array_max("_scores")
    total = F.aggregate("_scores", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    known = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)) & F.col("_familiar")
    labels = F.array(*map(F.lit, names))
    return (found.withColumns({"language": F.when(known, F.element_at(labels, _best(F.col("_scores")) + 1)),
                               "confidence": F.when(known, 1 / total).otherwise(F.lit(0.0))})
            .withColumn("kept", F.col("language").isNotNull() & (F.col("confidence") >= LEAST_CONFIDENCE))
            .select("_row.*", "language", "confidence", "kept"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every stored document; its source stands for the host."""
    return (identify_languages(load_table(spark, base_dir, "documents"))
            .select("doc_id", "lang", "source", "language", "confidence", "kept"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every stored web page, from its text, ``lang`` attribute, host and suffix."""
    pages = load_table(spark, base_dir, "pages")
    body = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    given = pages.select(F.col("page_id").alias("doc_id"), body.alias("text"),
                         F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("lang"),
                         F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1).alias("host"))
    return (identify_languages(given, host="host")
            .select(F.col("doc_id").alias("page_id"), "host", "lang", "language", "confidence", "kept"))
