"""Yearly engagement reports.

``year`` is always the calendar year of the counted row's own timestamp, and
every report counts each post once (its newest snapshot) and each comment,
vote or revision once however often it is stored.  Ratios are doubles
rounded half-even to four places and NULL when the denominator is zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import BADGE_CLASSES, HISTORY_TYPES, VOTE_TYPES, label, post_type
from ..functions.measures import count_if, percent, ratio, sum_or_zero, year
from ..functions.snapshots import distinct_rows, latest_posts


def avg_comments_per_user_year(comments: DataFrame) -> DataFrame:
    """Comments with an author divided by distinct commenters, per year."""
    c = (distinct_rows(comments, ["Id", "CreationDate", "UserId"])
         .where(F.col("CreationDate").isNotNull())
         .withColumn("year", year("CreationDate")))
    agg = c.groupBy("year").agg(F.count("UserId").alias("comments"),
                                F.count_distinct("UserId").alias("users"))
    return agg.select("year", "comments", "users", ratio("comments", "users").alias("per_user"))


def avg_posts_per_user_year(posts: DataFrame) -> DataFrame:
    """Posts of every type with an owner divided by distinct owners, per year."""
    p = (latest_posts(posts, ["Id", "CreationDate", "OwnerUserId"])
         .where(F.col("CreationDate").isNotNull())
         .withColumn("year", year("CreationDate")))
    agg = p.groupBy("year").agg(F.count("OwnerUserId").alias("posts"),
                                F.count_distinct("OwnerUserId").alias("users"))
    return agg.select("year", "posts", "users", ratio("posts", "users").alias("per_user"))


def answers_by_question_year(posts: DataFrame) -> DataFrame:
    """Sum of AnswerCount and questions with an accepted answer, by question year."""
    q = (latest_posts(posts, ["Id", "PostTypeId", "CreationDate", "AnswerCount", "AcceptedAnswerId"])
         .where((F.col("PostTypeId") == 1) & F.col("CreationDate").isNotNull()))
    return (q.groupBy(year("CreationDate").alias("year"))
            .agg(sum_or_zero(F.coalesce("AnswerCount", F.lit(0))).alias("answers"),
                 F.count("AcceptedAnswerId").alias("accepted")))


def answers_by_answer_year(posts: DataFrame) -> DataFrame:
    """Answers and accepted answers by the year the answer was written."""
    from .joins import answers_with_acceptance
    a = answers_with_acceptance(posts).where(F.col("CreationDate").isNotNull())
    return (a.groupBy(year("CreationDate").alias("year"))
            .agg(F.count("*").alias("answers"), count_if(F.col("is_accepted")).alias("accepted")))


def users_created_per_year(users: DataFrame) -> DataFrame:
    """Sign-ups per calendar year; users without a date are dropped.

    User Ids are unique, so sign-ups are counted as rows.
    """
    return (users.where(F.col("CreationDate").isNotNull())
            .groupBy(year("CreationDate").alias("year"))
            .agg(F.count("Id").alias("users")))


def users_by_post_type(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct owners per post type, by the owners' sign-up year and overall.

    Posts are reduced to distinct (type, owner) pairs before users join, so an
    owner of very many posts costs a few rows.  One rollup gives
    both levels; the grand total is dropped, and owners without a sign-up
    date appear only on the overall row (signup_year NULL).
    """
    owners = (latest_posts(posts, ["Id", "PostTypeId", "OwnerUserId"])
              .select(post_type("PostTypeId").alias("post_type"), "OwnerUserId").distinct())
    signups = users.select(F.col("Id").alias("OwnerUserId"), year("CreationDate").alias("signup_year")).distinct()
    base = owners.join(signups, "OwnerUserId")
    rolled = (base.rollup("post_type", "signup_year")
              .agg(F.count_distinct("OwnerUserId").alias("users"), F.grouping_id().alias("_g")))
    keep = ((F.col("_g") == 1) | ((F.col("_g") == 0) & F.col("signup_year").isNotNull()))
    return rolled.where(keep).select("post_type", "signup_year", "users")


def posts_by_type_year(posts: DataFrame) -> DataFrame:
    """Posts per calendar year and post type."""
    p = latest_posts(posts, ["Id", "PostTypeId", "CreationDate"]).where(F.col("CreationDate").isNotNull())
    return (p.groupBy(year("CreationDate").alias("year"), post_type("PostTypeId").alias("post_type"))
            .agg(F.count("*").alias("posts")))


def vote_types_per_year(votes: DataFrame) -> DataFrame:
    """Distinct votes and voted posts per year and vote type (NULL code as 0)."""
    v = (distinct_rows(votes, ["Id", "PostId", "VoteTypeId", "CreationDate"])
         .where(F.col("CreationDate").isNotNull())
         .withColumn("vote_type_id", F.coalesce("VoteTypeId", F.lit(0)).cast("bigint")))
    agg = (v.groupBy(year("CreationDate").alias("year"), "vote_type_id")
           .agg(F.count("*").alias("votes"), F.count_distinct("PostId").alias("posts")))
    return agg.select("year", "vote_type_id", label("vote_type_id", VOTE_TYPES).alias("vote_type"),
                      "votes", "posts")


def badge_classes_per_year(badges: DataFrame) -> DataFrame:
    """Badges and badge holders per award year and class (NULL class its own group).

    Badge Ids are unique, so badges are counted as rows and only the holders
    need a distinct count.
    """
    b = badges.select("Id", "UserId", "Date", "Class", "TagBased").where(F.col("Date").isNotNull())
    agg = (b.groupBy(year("Date").alias("year"), F.col("Class").alias("class"))
           .agg(F.count("Id").alias("badges"), F.count_distinct("UserId").alias("users"),
                count_if(F.col("TagBased")).alias("tag_based")))
    return agg.select("year", "class", label("class", BADGE_CLASSES).alias("class_type"),
                      "badges", "users", "tag_based")


def history_types_per_year(post_history: DataFrame) -> DataFrame:
    """Revision events, touched posts and revisions per year and history type."""
    h = (distinct_rows(post_history, ["Id", "PostHistoryTypeId", "PostId", "RevisionGUID", "CreationDate"])
         .where(F.col("CreationDate").isNotNull())
         .withColumn("history_type_id", F.coalesce("PostHistoryTypeId", F.lit(0)).cast("bigint")))
    agg = (h.groupBy(year("CreationDate").alias("year"), "history_type_id")
           .agg(F.count("*").alias("events"), F.count_distinct("PostId").alias("posts"),
                F.count_distinct("RevisionGUID").alias("revisions")))
    return agg.select("year", "history_type_id",
                      label("history_type_id", HISTORY_TYPES).alias("history_type"),
                      "events", "posts", "revisions")


def bounty_summary_per_year(votes: DataFrame) -> DataFrame:
    """Bounties started (vote type 8) and closed (9), with amounts, per year."""
    v = (distinct_rows(votes, ["Id", "VoteTypeId", "UserId", "CreationDate", "BountyAmount"])
         .where(F.col("VoteTypeId").isin(8, 9) & F.col("CreationDate").isNotNull()))
    start, close = F.col("VoteTypeId") == 8, F.col("VoteTypeId") == 9
    amount = F.coalesce("BountyAmount", F.lit(0))
    return (v.groupBy(year("CreationDate").alias("year"))
            .agg(count_if(start).alias("started"),
                 sum_or_zero(F.when(start, amount)).alias("started_amount"),
                 count_if(close).alias("closed"),
                 sum_or_zero(F.when(close, amount)).alias("closed_amount"),
                 F.count_distinct(F.when(start, F.col("UserId"))).alias("users")))


def editor_activity_per_year(post_history: DataFrame) -> DataFrame:
    """Revision events, distinct editors and the housekeeping account's share."""
    h = (distinct_rows(post_history, ["Id", "UserId", "CreationDate"])
         .where(F.col("CreationDate").isNotNull()))
    agg = (h.groupBy(year("CreationDate").alias("year"))
           .agg(F.count("*").alias("events"), F.count_distinct("UserId").alias("editors"),
                count_if(F.col("UserId") == -1).alias("community_events")))
    return agg.select("year", "events", "editors", "community_events",
                      ratio("community_events", "events").alias("community_share"))


def _question_answer_flags(posts: DataFrame) -> DataFrame:
    """Questions (newest snapshots) with a flag for having an answer row."""
    latest = latest_posts(posts, ["Id", "PostTypeId", "ParentId", "CreationDate", "AcceptedAnswerId"])
    q = latest.where((F.col("PostTypeId") == 1) & F.col("CreationDate").isNotNull())
    parents = (latest.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
               .select(F.col("ParentId").alias("_parent")).distinct())
    return (q.join(parents, q["Id"] == parents["_parent"], "left")
            .select("Id", year("CreationDate").alias("year"), "AcceptedAnswerId",
                    F.col("_parent").isNotNull().alias("answered")))


def accepted_answer_rate_per_year(posts: DataFrame) -> DataFrame:
    """Questions, answered questions, accepted questions and the acceptance rate."""
    agg = (_question_answer_flags(posts).groupBy("year")
           .agg(F.count("*").alias("questions"), count_if(F.col("answered")).alias("answered"),
                F.count("AcceptedAnswerId").alias("accepted")))
    return agg.select("year", "questions", "answered", "accepted",
                      ratio("accepted", "questions").alias("accept_rate"))


def unanswered_questions_per_year(posts: DataFrame) -> DataFrame:
    """Questions with no answer row present, and their share, per question year."""
    agg = (_question_answer_flags(posts).groupBy("year")
           .agg(F.count("*").alias("questions"), count_if(~F.col("answered")).alias("unanswered")))
    return agg.select("year", "questions", "unanswered",
                      percent("unanswered", "questions").alias("unanswered_pct"))


def active_users_per_year(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct posters, commenters, users who did both, and either, per year.

    Both activity sets are unioned with flags and reduced per (year, user)
    by an aggregate, so no join is needed.
    """
    p = (latest_posts(posts, ["Id", "CreationDate", "OwnerUserId"])
         .where(F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull())
         .select(year("CreationDate").alias("year"), F.col("OwnerUserId").alias("user"),
                 F.lit(True).alias("posted"), F.lit(False).alias("commented")))
    c = (comments.where(F.col("UserId").isNotNull() & F.col("CreationDate").isNotNull())
         .select(year("CreationDate").alias("year"), F.col("UserId").alias("user"),
                 F.lit(False).alias("posted"), F.lit(True).alias("commented")))
    per_user = (p.unionByName(c).groupBy("year", "user")
                .agg(F.max("posted").alias("posted"), F.max("commented").alias("commented")))
    return (per_user.groupBy("year")
            .agg(count_if(F.col("posted")).alias("posters"),
                 count_if(F.col("commented")).alias("commenters"),
                 count_if(F.col("posted") & F.col("commented")).alias("both"),
                 F.count("*").alias("active")))


def engagement_by_year(posts: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """One dashboard row per year: questions, answers, comments, sign-ups,
    posters, commenters and accepted questions.  The three yearly aggregates
    are tiny (one row per year) and are joined on year."""
    p = (latest_posts(posts, ["Id", "PostTypeId", "CreationDate", "OwnerUserId", "AcceptedAnswerId"])
         .where(F.col("CreationDate").isNotNull())
         .groupBy(year("CreationDate").alias("year"))
         .agg(count_if(F.col("PostTypeId") == 1).alias("questions"),
              count_if(F.col("PostTypeId") == 2).alias("answers"),
              F.count_distinct("OwnerUserId").alias("posters"),
              count_if((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull()).alias("accepted")))
    c = (distinct_rows(comments, ["Id", "CreationDate", "UserId"])
         .where(F.col("CreationDate").isNotNull())
         .groupBy(year("CreationDate").alias("year"))
         .agg(F.count("*").alias("comments"), F.count_distinct("UserId").alias("commenters")))
    u = users_created_per_year(users).withColumnRenamed("users", "signups")
    joined = p.join(c, "year", "full").join(u, "year", "full")
    cols = ["questions", "answers", "comments", "signups", "posters", "commenters", "accepted"]
    out = joined.select("year", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in cols])
    return out.where(reduce(lambda a, b: a | b, [F.col(k) > 0 for k in cols]))


def yearly_trend(comments: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Year-on-year change and peak flag for five engagement metrics.

    The change is NULL unless the previous calendar year has a row; every
    year tied at the maximum is a peak.  The window runs over the small
    yearly tables only.
    """
    def metric(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))

    question = F.col("PostTypeId") == 1
    per_year = (latest_posts(posts, ["Id", "PostTypeId", "CreationDate", "OwnerUserId", "AnswerCount", "AcceptedAnswerId"])
                .where(F.col("CreationDate").isNotNull())
                .groupBy(year("CreationDate").alias("year"))
                .agg(F.count("OwnerUserId").alias("posts"), F.count_distinct("OwnerUserId").alias("owners"),
                     count_if(question).alias("questions"),
                     sum_or_zero(F.when(question, F.col("AnswerCount"))).alias("answers"),
                     F.count(F.when(question, F.col("AcceptedAnswerId"))).alias("accepted")))
    of_posts = per_year.select("year", "questions", F.inline(F.array(
        metric("posts_per_user", ratio("posts", "owners")),
        metric("answers", F.col("answers")), metric("accepted", F.col("accepted")))))
    series = reduce(DataFrame.unionByName, [
        of_posts.where((F.col("metric") == "posts_per_user") | (F.col("questions") > 0)).drop("questions"),
        avg_comments_per_user_year(comments).select("year", F.inline(F.array(metric("comments_per_user", F.col("per_user"))))),
        users_created_per_year(users).select("year", F.inline(F.array(metric("signups", F.col("users"))))),
    ])
    by_year = Window.partitionBy("metric").orderBy("year")
    prev_year, prev_value = F.lag("year").over(by_year), F.lag("value").over(by_year)
    peak = F.max("value").over(Window.partitionBy("metric"))
    return series.select(
        "metric", "year", "value",
        F.when(prev_year == F.col("year") - 1, F.col("value") - prev_value).alias("change"),
        F.coalesce(F.col("value") == peak, F.lit(False)).alias("is_peak"))


def signup_cohort_retention(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Members of each sign-up-year cohort active in each later year.

    Activity is reduced to distinct (user, year) pairs before the join to
    users, so the join sees at most one row per user and year.
    """
    u = (users.where(F.col("CreationDate").isNotNull())
         .select(F.col("Id").alias("user"), year("CreationDate").alias("cohort_year")))
    sizes = u.groupBy("cohort_year").agg(F.count_distinct("user").alias("cohort_size"))
    p = (latest_posts(posts, ["Id", "CreationDate", "OwnerUserId"])
         .select(F.col("OwnerUserId").alias("user"), year("CreationDate").alias("activity_year")))
    c = comments.select(F.col("UserId").alias("user"), year("CreationDate").alias("activity_year"))
    act = (p.unionByName(c).where(F.col("user").isNotNull() & F.col("activity_year").isNotNull())
           .distinct())
    active = (act.join(u, "user").where(F.col("activity_year") >= F.col("cohort_year"))
              .groupBy("cohort_year", "activity_year").agg(F.count("*").alias("active")))
    return (active.join(sizes, "cohort_year")
            .select("cohort_year", "activity_year", "cohort_size", "active",
                    ratio("active", "cohort_size").alias("rate")))
