"""One entry point per report: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the typed tables as ``<name>.parquet``.
Each job reads only the tables and columns it needs and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import catalog, checks, closes, comments, estimates, graphs, joins, models, newcomers, rankings
from .operators import response, revisions, sessions, sites, storage, users, yearly
from .plans import dump_etl, exports, upsert, warehouse
from .session import case_sensitive, fresh_dir
from .sources import dump_xml
from .sources.tables import DUMP_TABLES, load_table, load_tables


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, base, n) for n in names]


def comments_with_post_type(spark: SparkSession, base: str) -> DataFrame:
    return joins.comments_with_post_type(*_t(spark, base, "comments", "posts"))


def posts_with_owner(spark: SparkSession, base: str) -> DataFrame:
    return joins.posts_with_owner(*_t(spark, base, "posts", "users"))


def answers_with_acceptance(spark: SparkSession, base: str) -> DataFrame:
    return joins.answers_with_acceptance(*_t(spark, base, "posts"))


def comments_by_post_type(spark: SparkSession, base: str) -> DataFrame:
    return comments.comments_by_post_type(*_t(spark, base, "comments", "posts"))


def comments_by_post_type_year(spark: SparkSession, base: str) -> DataFrame:
    return comments.comments_by_post_type_year(*_t(spark, base, "comments", "posts"))


def comments_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return comments.comments_crosstab(*_t(spark, base, "comments", "posts"))


def missing_years(spark: SparkSession, base: str) -> DataFrame:
    return comments.missing_years(*_t(spark, base, "comments", "posts"))


def avg_comments_per_user_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.avg_comments_per_user_year(*_t(spark, base, "comments"))


def avg_posts_per_user_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.avg_posts_per_user_year(*_t(spark, base, "posts"))


def answers_by_question_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.answers_by_question_year(*_t(spark, base, "posts"))


def answers_by_answer_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.answers_by_answer_year(*_t(spark, base, "posts"))


def users_created_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.users_created_per_year(*_t(spark, base, "users"))


def users_by_post_type(spark: SparkSession, base: str) -> DataFrame:
    return yearly.users_by_post_type(*_t(spark, base, "posts", "users"))


def yearly_trend(spark: SparkSession, base: str) -> DataFrame:
    return yearly.yearly_trend(*_t(spark, base, "comments", "posts", "users"))


def engagement_by_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.engagement_by_year(*_t(spark, base, "posts", "comments", "users"))


def posts_by_type_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.posts_by_type_year(*_t(spark, base, "posts"))


def vote_types_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.vote_types_per_year(*_t(spark, base, "votes"))


def badge_classes_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.badge_classes_per_year(*_t(spark, base, "badges"))


def history_types_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.history_types_per_year(*_t(spark, base, "post_history"))


def bounty_summary_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.bounty_summary_per_year(*_t(spark, base, "votes"))


def editor_activity_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.editor_activity_per_year(*_t(spark, base, "post_history"))


def accepted_answer_rate_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.accepted_answer_rate_per_year(*_t(spark, base, "posts"))


def unanswered_questions_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.unanswered_questions_per_year(*_t(spark, base, "posts"))


def active_users_per_year(spark: SparkSession, base: str) -> DataFrame:
    return yearly.active_users_per_year(*_t(spark, base, "posts", "comments"))


def signup_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return yearly.signup_cohort_retention(*_t(spark, base, "users", "posts", "comments"))


def top_answerers_per_year(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_answerers_per_year(*_t(spark, base, "posts"))


def top_commented_posts(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_commented_posts(*_t(spark, base, "comments", "posts"))


def related_tag_pairs(spark: SparkSession, base: str) -> DataFrame:
    return rankings.related_tag_pairs(*_t(spark, base, "posts"))


def tag_usage_per_year(spark: SparkSession, base: str) -> DataFrame:
    return rankings.tag_usage_per_year(*_t(spark, base, "posts"))


def duplicate_question_clusters(spark: SparkSession, base: str) -> DataFrame:
    return graphs.duplicate_question_clusters(*_t(spark, base, "post_links"))


def user_interaction_rank(spark: SparkSession, base: str) -> DataFrame:
    return graphs.user_interaction_rank(*_t(spark, base, "posts"))


def accepted_answer_model(spark: SparkSession, base: str) -> DataFrame:
    return models.accepted_answer_model(*_t(spark, base, "posts", "users", "comments"))


def engagement_factor_model(spark: SparkSession, base: str) -> DataFrame:
    return models.engagement_factor_model(*_t(spark, base, "users", "posts", "comments", "votes", "badges"))


def relationship_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.relationship_check(load_tables(spark, base))


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    return checks.orphan_rows(load_tables(spark, base))


def comment_count_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.comment_count_check(*_t(spark, base, "posts", "comments"))


def answer_count_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.answer_count_check(*_t(spark, base, "posts"))


def date_order_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.date_order_check(*_t(spark, base, "posts", "comments"))


def score_from_votes(spark: SparkSession, base: str) -> DataFrame:
    return checks.score_from_votes(*_t(spark, base, "posts", "votes"))


def link_types_summary(spark: SparkSession, base: str) -> DataFrame:
    return checks.link_types_summary(*_t(spark, base, "post_links", "posts"))


def duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    return checks.duplicate_ids(load_tables(spark, base))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    return checks.null_counts(load_tables(spark, base))


def schema_report(spark: SparkSession, base: str) -> DataFrame:
    return checks.schema_report(spark, load_tables(spark, base))


def describe_table(spark: SparkSession, base: str) -> DataFrame:
    return checks.describe_table(load_table(spark, base, "comments"), ["Id", "PostId", "Score", "UserId"])


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    return checks.distinct_values(load_table(spark, base, "posts"), "PostTypeId")


def comments_preview(spark: SparkSession, base: str) -> DataFrame:
    return checks.preview(load_table(spark, base, "comments"), 5, "Id")


def question_response_times(spark: SparkSession, base: str) -> DataFrame:
    return response.question_response_times(*_t(spark, base, "posts"))


def response_time_by_year(spark: SparkSession, base: str) -> DataFrame:
    return response.response_time_by_year(*_t(spark, base, "posts"))


def approx_response_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return response.approx_response_time_quantiles(*_t(spark, base, "posts"))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return users.user_activity_summary(*_t(spark, base, "users", "posts", "comments", "badges"))


def user_badge_firsts(spark: SparkSession, base: str) -> DataFrame:
    return users.user_badge_firsts(*_t(spark, base, "users", "badges"))


def latest_revisions(spark: SparkSession, base: str) -> DataFrame:
    return revisions.latest_revisions(*_t(spark, base, "post_history", "posts"))


def post_versions(spark: SparkSession, base: str) -> DataFrame:
    return revisions.post_versions(*_t(spark, base, "post_history"))


def activity_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.activity_sessions(*_t(spark, base, "posts", "comments"))


def approx_users_per_year(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_users_per_year(*_t(spark, base, "posts", "comments"))


def sampled_comments_by_post_type(spark: SparkSession, base: str) -> DataFrame:
    return estimates.sampled_comments_by_post_type(*_t(spark, base, "comments", "posts"))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "dump_lines").select("site", "file_name", "line_no", "line")


def _etl_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Load one dump file of every site, with exports and quarantine; return the stored table."""
    out = fresh_dir(spark, f"etl-{table}")
    dump_etl.load_sites(_lines(spark, base), out, tables=(table,))
    return dump_etl.read_loaded(spark, out, table)


def etl_posts(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "posts")


def etl_post_history(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "post_history")


def etl_users(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "users")


def etl_votes(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "votes")


def etl_tags(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "tags")


def etl_post_links(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "post_links")


def etl_badges(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "badges")


def etl_comments(spark: SparkSession, base: str) -> DataFrame:
    return _etl_table(spark, base, "comments")


def xml_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "quarantine")
    dump_etl.write_quarantine(dump_xml.parse_lines(_lines(spark, base)), out)
    return dump_etl.read_quarantine(spark, out)


def etl_dump(spark: SparkSession, base: str) -> DataFrame:
    return dump_etl.dump_etl(spark, _lines(spark, base), fresh_dir(spark, "etl-dump"))


def undeclared_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Load all sites with every attribute, in a session that keeps names apart that differ in case alone."""
    lines = _lines(case_sensitive(spark), base)
    out = fresh_dir(spark, "attributes")
    dump_etl.undeclared_attributes(lines, f"{out}/sites").write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def multi_site_load(spark: SparkSession, base: str) -> DataFrame:
    return dump_etl.multi_site_load(spark, _lines(spark, base), fresh_dir(spark, "sites"))


def site_engagement_summary(spark: SparkSession, base: str) -> DataFrame:
    return sites.site_engagement_summary(_lines(spark, base))


def manifest_sizes(spark: SparkSession, base: str) -> DataFrame:
    return storage.manifest_sizes(load_table(spark, base, "archive_files"))


def manifest_total_size(spark: SparkSession, base: str) -> DataFrame:
    return storage.manifest_total_size(load_table(spark, base, "archive_files"))


def export_round_trip(spark: SparkSession, base: str) -> DataFrame:
    return exports.round_trip(spark, load_table(spark, base, "comments"), fresh_dir(spark, "export"))


WAREHOUSE_DATABASE = "qa_dump"


def warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.warehouse_load(spark, load_tables(spark, base), WAREHOUSE_DATABASE,
                                    location=fresh_dir(spark, "warehouse"))


def partitioned_load(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.partitioned_load(spark, load_tables(spark, base), "qa_dump_by_year", fresh_dir(spark, "by-year"))


def reporting_views(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.reporting_views(spark, load_tables(spark, base), "qa_reporting", fresh_dir(spark, "reporting"))


def posts_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge all post snapshots into a keyed table, then replay the same merge."""
    posts = load_table(spark, base, "posts")
    target = fresh_dir(spark, "posts-current") + "/posts"
    upsert.merge_posts(spark, posts, target)
    upsert.merge_posts(spark, posts, target)
    return upsert.read_posts(spark, target, posts.columns)


def badge_name_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.badge_name_counts(*_t(spark, base, "badges"))


def tag_wiki_coverage(spark: SparkSession, base: str) -> DataFrame:
    return catalog.tag_wiki_coverage(*_t(spark, base, "tags", "posts"))


def question_closes_per_year(spark: SparkSession, base: str) -> DataFrame:
    return closes.question_closes_per_year(*_t(spark, base, "post_history"))


def user_reputation_from_votes(spark: SparkSession, base: str) -> DataFrame:
    return users.reputation_from_votes(*_t(spark, base, "users", "posts", "votes"))


def close_voters(spark: SparkSession, base: str) -> DataFrame:
    return closes.close_voters(*_t(spark, base, "post_history"))


def question_close_reasons_per_year(spark: SparkSession, base: str) -> DataFrame:
    return closes.question_close_reasons_per_year(*_t(spark, base, "close_events"))


def tag_experts(spark: SparkSession, base: str) -> DataFrame:
    return rankings.tag_experts(*_t(spark, base, "posts"))


def newcomer_return(spark: SparkSession, base: str) -> DataFrame:
    return newcomers.newcomer_return(*_t(spark, base, "posts", "comments"))
