"""How fast questions get answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import count_if, hours_between, ratio, year
from ..functions.snapshots import latest_posts
from .quantiles import exact_median


def _per_question(latest: DataFrame) -> DataFrame:
    """Per question Id: asked_at, AcceptedAnswerId and first_answer_at.

    One grouped pass: a question keys its own row by Id and an answer keys
    its row by ParentId, so asking and answering times meet in one
    aggregation instead of a self-join.  ``min`` and ``max`` are partially
    aggregated, so a question with very many answers is no hotter than
    others.  Groups without a question row (answers to a post that is not a
    stored question) are dropped.
    """
    is_q, is_a = F.col("PostTypeId") == 1, F.col("PostTypeId") == 2
    key = F.when(is_q, F.col("Id")).when(is_a, F.col("ParentId"))
    return (latest.select(key.alias("_qid"), "PostTypeId", "CreationDate", "AcceptedAnswerId")
            .where(F.col("_qid").isNotNull())
            .groupBy("_qid")
            .agg(F.max(F.when(is_q, F.lit(True))).alias("_is_q"),
                 F.max(F.when(is_q, F.col("CreationDate"))).alias("asked_at"),
                 F.max(F.when(is_q, F.col("AcceptedAnswerId"))).alias("AcceptedAnswerId"),
                 F.min(F.when(is_a, F.col("CreationDate"))).alias("first_answer_at"))
            .where(F.col("_is_q")))


def question_response_times(posts: DataFrame) -> DataFrame:
    """Per question: first answer time, hours to it, and hours to the accepted answer.

    The accepted answer is looked up among all stored posts, since it need
    not be one of the question's own answers.
    """
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate", "AcceptedAnswerId"])
    q = _per_question(latest)
    acc = latest.select(F.col("Id").alias("_aid"), F.col("CreationDate").alias("_accepted_at"))
    j = q.join(acc, F.col("AcceptedAnswerId") == acc["_aid"], "left")
    return j.select(F.col("_qid").alias("Id"), "asked_at", "first_answer_at",
                    hours_between("asked_at", "first_answer_at").alias("hours_to_first"),
                    "AcceptedAnswerId",
                    hours_between("asked_at", "_accepted_at").alias("hours_to_accepted"))


def _answered(posts: DataFrame) -> DataFrame:
    """(question year, hours to first answer) for answered questions; the
    accepted-answer lookup is not needed here, so it is not planned."""
    q = _per_question(latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate", "AcceptedAnswerId"]))
    return (q.where(F.col("first_answer_at").isNotNull() & F.col("asked_at").isNotNull())
            .select(year("asked_at").alias("year"),
                    hours_between("asked_at", "first_answer_at").alias("hours_to_first")))


def response_time_by_year(posts: DataFrame) -> DataFrame:
    """Answered questions, exact median hours to first answer, and the share
    answered within a day, per question year."""
    a = _answered(posts)
    counts = a.groupBy("year").agg(F.count("*").alias("answered"),
                                   count_if(F.col("hours_to_first") <= 24).alias("_day"))
    med = exact_median(a, "year", "hours_to_first").select("year", F.col("median").alias("median_hours"))
    return (counts.join(med, "year")
            .select("year", "answered", "median_hours", ratio("_day", "answered").alias("within_day")))


def approx_response_time_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of hours to first answer per year,
    from mergeable quantile sketches (rank error at most n / accuracy)."""
    a = _answered(posts)
    q = F.percentile_approx("hours_to_first", [0.5, 0.9, 0.99], accuracy)
    return (a.groupBy("year").agg(F.count("*").alias("answered"), q.alias("_q"))
            .select("year", "answered", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
