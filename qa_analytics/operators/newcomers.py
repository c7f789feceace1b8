"""Whether people come back after their first question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import same_key
from ..functions.measures import count_if, ratio, year
from ..functions.snapshots import latest_posts


def newcomer_return(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Newcomers and those who returned, by year and outcome of their first question.

    Returning means a post or comment more than 30 and at most 365 days after
    that question.  Newcomers without a full year of data after it are left out,
    as is the housekeeping account.
    """
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate", "OwnerUserId", "AcceptedAnswerId"])
    last = latest.agg(F.max("CreationDate")).scalar()
    days = lambda n: F.expr(f"INTERVAL {n} DAYS")
    first = (latest.where((F.col("PostTypeId") == 1) & (F.col("OwnerUserId") != -1) & F.col("CreationDate").isNotNull())
             .groupBy(F.col("OwnerUserId").alias("newcomer"))
             .agg(F.min(F.struct("CreationDate", "Id", "AcceptedAnswerId")).alias("_q"))
             .select("newcomer", F.col("_q.CreationDate").alias("first_at"), F.col("_q.Id").alias("question"),
                     F.col("_q.AcceptedAnswerId").isNotNull().alias("accepted"))
             .where(F.col("first_at") + days(365) <= last))
    activity = (latest.select(F.col("OwnerUserId").alias("user"), F.col("CreationDate").alias("at"))
                .unionByName(comments.select(F.col("UserId").alias("user"), F.col("CreationDate").alias("at"))))
    back = (activity.join(first.select("newcomer", "first_at"), same_key(F.col("user"), F.col("newcomer")))
            .where((F.col("at") > F.col("first_at") + days(30)) & (F.col("at") <= F.col("first_at") + days(365)))
            .select(F.col("user").alias("_back")).distinct())
    answered = latest.where(F.col("PostTypeId") == 2).select(F.col("ParentId").alias("_answered")).distinct()
    outcome = (F.when(F.col("accepted"), "accepted").when(F.col("_answered").isNotNull(), "answered")
               .otherwise("unanswered"))
    return (first.join(back, F.col("newcomer") == F.col("_back"), "left")
            .join(answered, F.col("question") == F.col("_answered"), "left")
            .groupBy(year("first_at").alias("year"), outcome.alias("outcome"))
            .agg(F.count("*").alias("newcomers"), count_if(F.col("_back").isNotNull()).alias("returned"))
            .withColumn("rate", ratio("returned", "newcomers")))
