"""Small corpora for the tests.  All texts are made up from random syllables."""

from __future__ import annotations

import random
import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "né", "ru", "To", "ß"]) for _ in range(2)) + str(rng.randrange(vocabulary))
            for _ in range(n)]


def frame(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], parts: int = 3) -> DataFrame:
    """Documents from ``{id: text}`` or ``(id, text)`` pairs, dealt over several partitions."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, "en", "s.example", len(t or "")) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def with_repeats(seed: int, docs: int = 60) -> dict[int, str | None]:
    """Documents that share passages of 5 to 60 words, with copies, self-repeats and odd texts."""
    rng = random.Random(seed)
    passages = [words(rng, rng.randrange(5, 60)) for _ in range(8)]
    texts: dict[int, str | None] = {}
    for i in range(docs):
        own = words(rng, rng.randrange(0, 80))
        for _ in range(rng.randrange(0, 3)):
            at = rng.randrange(0, len(own) + 1)
            own[at:at] = rng.choice(passages)
        texts[i * 3 + 1] = rng.choice([" ", " ", "\n", "  "]).join(own)
    some = list(texts)
    texts[some[20]] = texts[some[5]]
    texts[some[21]] = texts[some[5]]
    texts[some[30]] = " ".join(["same"] * 90)
    texts[some[31]] = "x" * 450
    texts[some[32]] = " ".join(passages[0] * 4)
    texts[some[40]], texts[some[41]], texts[some[42]] = None, "", " \n\t "
    return texts


def shuffle_files(spark) -> set[str]:
    """The shuffle files that this local session has on its disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def settles(holds: Callable[[], bool], seconds: int = 20) -> bool:
    """Whether something becomes true; Spark removes files in the background."""
    end = time.monotonic() + seconds
    while not holds() and time.monotonic() < end:
        time.sleep(0.2)
    return holds()
