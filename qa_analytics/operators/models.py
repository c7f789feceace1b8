"""Models over the dump: will a question get an accepted answer, and which
user behaviours go with engagement.

Features are built with DataFrame aggregations (one partial aggregation per
activity table, keyed by question or user, then one-to-one joins), and the
models are Spark ML estimators, so training is distributed like the rest of
the jobs.  No feature reads ``AcceptedAnswerId`` or anything derived from it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import count_if, hours_between
from ..functions.snapshots import distinct_rows, latest_posts

HELD_OUT_EVERY = 5

QUESTION_FEATURES = [
    "score", "views", "stored_answers", "stored_comments", "favorites", "title_chars",
    "body_chars", "tags", "closed", "community_owned", "created_hour", "created_year",
    "answers_present", "answer_max_score", "answer_score_sum", "hours_to_first_answer",
    "answerer_max_reputation", "comments_present", "asker_known", "asker_reputation",
    "asker_age_days",
]


def question_features(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per question (newest snapshot): ``Id``, ``label`` and the features.

    ``label`` is 1.0 when the question names an accepted answer.  Missing
    numbers are 0, with ``asker_known`` and ``answers_present`` telling the
    model when an aggregate had nothing to work on.
    """
    # Text is reduced to lengths before the snapshot shuffle, so Body and
    # Title are read but never moved between tasks.
    sized = posts.select(
        "Id", "PostTypeId", "ParentId", "CreationDate", "Score", "ViewCount", "AnswerCount",
        "CommentCount", "FavoriteCount", "ClosedDate", "CommunityOwnedDate", "OwnerUserId",
        "AcceptedAnswerId", "LastActivityDate",
        F.length("Title").alias("_title_chars"), F.length("Body").alias("_body_chars"),
        F.size(F.regexp_extract_all(F.coalesce("Tags", F.lit("")), F.lit("<([^>]*)>"), 1)).alias("_tags"))
    latest = latest_posts(sized, ["Id", "PostTypeId", "ParentId", "CreationDate", "Score", "ViewCount",
                                  "AnswerCount", "CommentCount", "FavoriteCount", "_title_chars",
                                  "_body_chars", "_tags", "ClosedDate", "CommunityOwnedDate",
                                  "OwnerUserId", "AcceptedAnswerId"])
    q = latest.where(F.col("PostTypeId") == 1)
    rep = users.select(F.col("Id").alias("_uid"), F.col("Reputation").alias("_rep"),
                       F.col("CreationDate").alias("_signup"))
    answers = (latest.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
               .select(F.col("ParentId").alias("_qid"), F.col("CreationDate").alias("_at"),
                       F.col("Score").alias("_ascore"), F.col("OwnerUserId").alias("_aowner")))
    answers = answers.join(rep, answers["_aowner"] == rep["_uid"], "left")
    per_q = (answers.groupBy("_qid")
             .agg(F.count(F.lit(1)).alias("answers_present"), F.max("_ascore").alias("answer_max_score"),
                  F.sum("_ascore").alias("answer_score_sum"), F.min("_at").alias("_first_at"),
                  F.max("_rep").alias("answerer_max_reputation")))
    per_c = (distinct_rows(comments, ["Id", "PostId"]).groupBy(F.col("PostId").alias("_cpid"))
             .agg(F.count(F.lit(1)).alias("comments_present")))
    j = (q.join(per_q, q["Id"] == per_q["_qid"], "left")
         .join(per_c, q["Id"] == per_c["_cpid"], "left")
         .join(rep, q["OwnerUserId"] == rep["_uid"], "left"))
    num = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    flag = lambda c: c.cast("double")
    feats = {
        "score": num(F.col("Score")),
        "views": num(F.col("ViewCount")),
        "stored_answers": num(F.col("AnswerCount")),
        "stored_comments": num(F.col("CommentCount")),
        "favorites": num(F.col("FavoriteCount")),
        "title_chars": num(F.col("_title_chars")),
        "body_chars": num(F.col("_body_chars")),
        "tags": num(F.col("_tags")),
        "closed": flag(F.col("ClosedDate").isNotNull()),
        "community_owned": flag(F.col("CommunityOwnedDate").isNotNull()),
        "created_hour": num(F.hour("CreationDate")),
        "created_year": num(F.year("CreationDate")),
        "answers_present": num(F.col("answers_present")),
        "answer_max_score": num(F.col("answer_max_score")),
        "answer_score_sum": num(F.col("answer_score_sum")),
        "hours_to_first_answer": num(hours_between("CreationDate", "_first_at")),
        "answerer_max_reputation": num(F.col("answerer_max_reputation")),
        "comments_present": num(F.col("comments_present")),
        "asker_known": flag(F.col("_uid").isNotNull()),
        "asker_reputation": num(F.col("_rep")),
        "asker_age_days": num(hours_between("_signup", "CreationDate") / F.lit(24.0)),
    }
    label = F.col("AcceptedAnswerId").isNotNull().cast("double").alias("label")
    return j.select("Id", label, *[c.alias(n) for n, c in feats.items()])


def accepted_answer_model(posts: DataFrame, users: DataFrame, comments: DataFrame,
                          max_iter: int = 60, max_depth: int = 5, seed: int = 7) -> DataFrame:
    """``(Id, probability)`` for held-out questions (``Id`` divisible by 5).

    Gradient-boosted trees are trained on the other questions; the held-out
    ones are scored with the probability of ending with an accepted answer.
    """
    data = question_features(posts, users, comments)
    held_out = F.pmod(F.col("Id"), F.lit(HELD_OUT_EVERY)) == 0
    train = data.where(~held_out)
    test = data.where(held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=QUESTION_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter,
                      maxDepth=max_depth, seed=seed),
    ])
    model = pipeline.fit(train)
    return (model.transform(test)
            .select("Id", vector_to_array("probability")[1].alias("probability")))


ENGAGEMENT_FACTORS = [
    "questions", "answers", "comments", "accepted_answers", "post_score", "votes_received",
    "favorites_given", "bounties_offered", "badges", "gold_badges", "up_votes_cast",
    "down_votes_cast", "profile_views", "profile_filled", "account_days",
]


def user_behaviour(users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame,
                   badges: DataFrame) -> DataFrame:
    """One row per user: ``Id``, ``engagement`` (log of 1 + reputation) and
    the behaviour factors, each aggregated per user before the joins."""
    latest = latest_posts(posts, ["Id", "PostTypeId", "Score", "OwnerUserId", "AcceptedAnswerId"])
    accepted = (latest.where(F.col("PostTypeId") == 1).select(F.col("AcceptedAnswerId").alias("_acc"))
                .where(F.col("_acc").isNotNull()).distinct())
    owned = latest.where(F.col("OwnerUserId").isNotNull())
    owned = owned.join(accepted, owned["Id"] == accepted["_acc"], "left")
    v = distinct_rows(votes, ["Id", "PostId", "VoteTypeId", "UserId", "BountyAmount"])
    received = (v.where(F.col("VoteTypeId").isin(2, 3)).groupBy(F.col("PostId").alias("_vpid"))
                .agg(F.count(F.lit(1)).alias("_votes")))
    owned = owned.join(received, owned["Id"] == received["_vpid"], "left")
    per_post = (owned.groupBy(F.col("OwnerUserId").alias("_pu"))
                .agg(count_if(F.col("PostTypeId") == 1).alias("questions"),
                     count_if(F.col("PostTypeId") == 2).alias("answers"),
                     count_if(F.col("_acc").isNotNull()).alias("accepted_answers"),
                     F.sum("Score").alias("post_score"), F.sum("_votes").alias("votes_received")))
    per_comment = (distinct_rows(comments, ["Id", "UserId"]).where(F.col("UserId").isNotNull())
                   .groupBy(F.col("UserId").alias("_cu")).agg(F.count(F.lit(1)).alias("comments")))
    per_vote = (v.where(F.col("UserId").isNotNull()).groupBy(F.col("UserId").alias("_vu"))
                .agg(count_if(F.col("VoteTypeId") == 5).alias("favorites_given"),
                     F.sum(F.when(F.col("VoteTypeId") == 8, F.col("BountyAmount"))).alias("bounties_offered")))
    per_badge = (badges.where(F.col("UserId").isNotNull()).groupBy(F.col("UserId").alias("_bu"))
                 .agg(F.count(F.lit(1)).alias("badges"), count_if(F.col("Class") == 1).alias("gold_badges")))
    u = users.select("Id", "Reputation", "UpVotes", "DownVotes", "Views", "AboutMe", "WebsiteUrl",
                     "Location", "CreationDate", "LastAccessDate")
    j = (u.join(per_post, u["Id"] == per_post["_pu"], "left")
         .join(per_comment, u["Id"] == per_comment["_cu"], "left")
         .join(per_vote, u["Id"] == per_vote["_vu"], "left")
         .join(per_badge, u["Id"] == per_badge["_bu"], "left"))
    num = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if isinstance(c, str) \
        else F.coalesce(c.cast("double"), F.lit(0.0))
    filled = sum((F.col(c).isNotNull() & (F.length(F.col(c)) > 0)).cast("double")
                 for c in ("AboutMe", "WebsiteUrl", "Location"))
    cols = {n: num(n) for n in ("questions", "answers", "comments", "accepted_answers", "post_score",
                                "votes_received", "favorites_given", "bounties_offered", "badges",
                                "gold_badges")}
    cols.update({
        "up_votes_cast": num("UpVotes"), "down_votes_cast": num("DownVotes"),
        "profile_views": num("Views"), "profile_filled": filled,
        "account_days": num(hours_between("CreationDate", "LastAccessDate") / F.lit(24.0)),
    })
    engagement = F.log1p(F.greatest(F.coalesce(F.col("Reputation").cast("double"), F.lit(0.0)),
                                     F.lit(0.0))).alias("engagement")
    # Counts are heavy-tailed; log1p keeps a handful of very active users from
    # dominating the fit.  Signed sums (scores) keep their sign.
    logged = [F.signum(c) * F.log1p(F.abs(c)) for c in cols.values()]
    return j.select("Id", engagement, *[c.alias(n) for c, n in zip(logged, cols)])


def engagement_factor_model(users: DataFrame, posts: DataFrame, comments: DataFrame,
                            votes: DataFrame, badges: DataFrame) -> DataFrame:
    """``(factor, coefficient, correlation, importance_rank, r2)``.

    A linear model of engagement (log of 1 + reputation) on standardised
    behaviour factors, so coefficients are comparable: each is the change in
    engagement for one standard deviation of the factor with the others
    held fixed.  ``correlation`` is the plain Pearson correlation with
    engagement.  Factors are ranked by the size of their coefficient.
    """
    data = user_behaviour(users, posts, comments, votes, badges)
    spark = data.sparkSession
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=ENGAGEMENT_FACTORS, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="engagement", regParam=0.01,
                         elasticNetParam=0.0),
    ])
    model = pipeline.fit(data)
    lr = model.stages[-1]
    corr = data.agg(*[F.corr(f, "engagement").alias(f) for f in ENGAGEMENT_FACTORS]).first()
    rows = [(f, float(c), None if corr[f] is None else float(corr[f]))
            for f, c in zip(ENGAGEMENT_FACTORS, lr.coefficients.toArray())]
    out = spark.createDataFrame(rows, "factor string, coefficient double, correlation double")
    w = Window.orderBy(F.abs("coefficient").desc(), "factor")
    return (out.withColumn("importance_rank", F.row_number().over(w))
            .withColumn("r2", F.lit(float(lr.summary.r2))))
