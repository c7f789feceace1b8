"""Per-user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import count_if, micros_between
from ..functions.snapshots import distinct_rows, latest_posts


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame,
                          badges: DataFrame) -> DataFrame:
    """One row per user: questions, answers, comments, badges by class, and
    first and last activity.  Each activity table is aggregated per user
    first (partial aggregates absorb very active users), then the per-user
    rows are joined one-to-one."""
    u = users.select("Id")
    p = (latest_posts(posts, ["Id", "PostTypeId", "CreationDate", "OwnerUserId"])
         .where(F.col("OwnerUserId").isNotNull())
         .groupBy(F.col("OwnerUserId").alias("_pu"))
         .agg(count_if(F.col("PostTypeId") == 1).alias("_q"), count_if(F.col("PostTypeId") == 2).alias("_a"),
              F.min("CreationDate").alias("_pmin"), F.max("CreationDate").alias("_pmax")))
    c = (distinct_rows(comments, ["Id", "UserId", "CreationDate"])
         .where(F.col("UserId").isNotNull())
         .groupBy(F.col("UserId").alias("_cu"))
         .agg(F.count("*").alias("_c"), F.min("CreationDate").alias("_cmin"),
              F.max("CreationDate").alias("_cmax")))
    b = (badges.where(F.col("UserId").isNotNull())
         .groupBy(F.col("UserId").alias("_bu"))
         .agg(*[count_if(F.col("Class") == k).alias(n) for k, n in ((1, "_g"), (2, "_s"), (3, "_b"))]))
    j = (u.join(p, u["Id"] == p["_pu"], "left").join(c, u["Id"] == c["_cu"], "left")
         .join(b, u["Id"] == b["_bu"], "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("Id", z("_q").alias("questions"), z("_a").alias("answers"), z("_c").alias("comments"),
                    z("_g").alias("gold"), z("_s").alias("silver"), z("_b").alias("bronze"),
                    F.least("_pmin", "_cmin").alias("first_activity"),
                    F.greatest("_pmax", "_cmax").alias("last_activity"))


def user_badge_firsts(users: DataFrame, badges: DataFrame) -> DataFrame:
    """First gold, silver and bronze badge per user, and whole days from
    sign-up to the first badge of any class (floor; negative if earlier)."""
    b = (badges.where(F.col("UserId").isNotNull())
         .groupBy(F.col("UserId").alias("_bu"))
         .agg(F.min(F.when(F.col("Class") == 1, F.col("Date"))).alias("first_gold"),
              F.min(F.when(F.col("Class") == 2, F.col("Date"))).alias("first_silver"),
              F.min(F.when(F.col("Class") == 3, F.col("Date"))).alias("first_bronze"),
              F.min("Date").alias("_first")))
    u = users.select("Id", "CreationDate")
    j = u.join(b, u["Id"] == b["_bu"])
    days = F.floor(micros_between("CreationDate", "_first") / F.lit(86_400_000_000.0)).cast("bigint")
    return j.select("Id", "first_gold", "first_silver", "first_bronze", days.alias("days_to_first"))


# Reputation per event, by the site's published rules: question up votes
# were worth 5 before 2019-11-13 and 10 from then on; answer up votes 10; a
# down vote costs the post's owner 2; an accepted answer earns its owner 15
# and the asker 2 (nothing when users accept their own answer); up-vote
# reputation is capped at 200 per user and day; a new account starts at 1.
QUESTION_UP_OLD, QUESTION_UP_NEW, QUESTION_UP_SWITCH = 5, 10, "2019-11-13"
ANSWER_UP, DOWN_VOTE, ACCEPTED, ACCEPTER = 10, -2, 15, 2
DAILY_UP_CAP, START_REPUTATION = 200, 1


def reputation_from_votes(users: DataFrame, posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Each user's reputation rebuilt from up and down votes on their posts,
    accepted answers and bounties, next to the stored Reputation.

    Votes are first counted per (post, day, vote type), so a post that holds
    a third of all votes becomes one row per day before it meets the posts
    table.  Those rows are joined to the newest snapshot of each question
    and answer, summed per (owner, day) to apply the daily cap, then per
    owner; every step is a partial-then-final aggregation, so a user who
    owns most posts is never one task's whole input.  Votes cast after a
    post became community-owned earn nothing.  Bounties come from the vote
    rows: a bounty close pays BountyAmount to the answer's owner and a
    bounty start charges it to the voter.  The rebuild is an estimate: the
    dump holds no deleted posts, suggested edits or reversals, so
    ``difference`` shows how much of the stored figure those explain.
    """
    v = distinct_rows(votes.where(F.col("VoteTypeId").isin(2, 3, 8, 9)),
                      ["Id", "PostId", "VoteTypeId", "UserId", "CreationDate", "BountyAmount"])
    day = F.to_date("CreationDate")
    per_post = (v.where(F.col("VoteTypeId") != 8)
                .groupBy("PostId", day.alias("day"), "VoteTypeId")
                .agg(F.count("*").alias("n"), F.sum("BountyAmount").alias("bounty")))
    p = (latest_posts(posts, ["Id", "PostTypeId", "OwnerUserId", "AcceptedAnswerId", "CommunityOwnedDate"])
         .where(F.col("PostTypeId").isin(1, 2) & F.col("OwnerUserId").isNotNull()))
    j = (per_post.join(p.select(F.col("Id").alias("_pid"), "PostTypeId", "OwnerUserId", "CommunityOwnedDate"),
                       per_post["PostId"] == F.col("_pid"))
         .where(F.col("CommunityOwnedDate").isNull() | (F.col("day") < F.to_date("CommunityOwnedDate"))))
    vtype, ptype = F.col("VoteTypeId"), F.col("PostTypeId")
    up_worth = (F.when(ptype == 2, ANSWER_UP)
                .when(F.col("day") < F.lit(QUESTION_UP_SWITCH).cast("date"), QUESTION_UP_OLD)
                .otherwise(QUESTION_UP_NEW))
    daily = (j.groupBy("OwnerUserId", "day")
             .agg(F.sum(F.when(vtype == 2, F.col("n") * up_worth)).alias("_up_rep"),
                  F.sum(F.when(vtype == 3, F.col("n"))).alias("_down"),
                  F.sum(F.when(vtype == 2, F.col("n"))).alias("_up"),
                  F.sum(F.when(vtype == 9, F.col("bounty"))).alias("_bounty_in")))
    up_rep = F.coalesce("_up_rep", F.lit(0))
    by_owner = (daily.groupBy(F.col("OwnerUserId").alias("_u"))
                .agg(F.sum(F.least(up_rep, F.lit(DAILY_UP_CAP)) + F.coalesce("_down", F.lit(0)) * DOWN_VOTE)
                     .alias("_vote_rep"),
                     F.sum("_up").alias("_up"), F.sum("_down").alias("_down"),
                     count_if(up_rep > DAILY_UP_CAP).alias("_capped_days"),
                     F.sum("_bounty_in").alias("_bounty_in")))
    q = p.where((ptype == 1) & F.col("AcceptedAnswerId").isNotNull()).select(
        F.col("OwnerUserId").alias("_asker"), F.col("AcceptedAnswerId").alias("_aid"))
    a = p.where(ptype == 2).select(F.col("Id").alias("_ans"), F.col("OwnerUserId").alias("_answerer"))
    pairs = q.join(a, q["_aid"] == a["_ans"]).where(F.col("_asker") != F.col("_answerer"))
    accepts = (pairs.select(F.expr(f"stack(2, _answerer, {ACCEPTED}, 1, _asker, {ACCEPTER}, 0)"
                                   " AS (_u, _rep, _is_answer)"))
               .groupBy(F.col("_u").alias("_au"))
               .agg(F.sum("_rep").alias("_accept_rep"), F.sum("_is_answer").alias("_accepted")))
    spent = (v.where((F.col("VoteTypeId") == 8) & F.col("UserId").isNotNull())
             .groupBy(F.col("UserId").alias("_su")).agg(F.sum("BountyAmount").alias("_bounty_out")))
    u = users.select("Id", "Reputation")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    r = (u.join(by_owner, u["Id"] == by_owner["_u"], "left")
         .join(accepts, u["Id"] == accepts["_au"], "left")
         .join(spent, u["Id"] == spent["_su"], "left"))
    rebuilt = F.greatest(F.lit(START_REPUTATION).cast("bigint"),
                         START_REPUTATION + z("_vote_rep") + z("_accept_rep") + z("_bounty_in") - z("_bounty_out"))
    return r.select(F.col("Id").alias("user_id"), F.col("Reputation").alias("reputation"),
                    rebuilt.alias("rebuilt_reputation"),
                    (F.col("Reputation") - rebuilt).alias("difference"),
                    z("_up").alias("up_votes"), z("_down").alias("down_votes"),
                    z("_accepted").alias("accepted_answers"), z("_capped_days").alias("capped_days"),
                    z("_bounty_in").alias("bounty_earned"), z("_bounty_out").alias("bounty_spent"))
