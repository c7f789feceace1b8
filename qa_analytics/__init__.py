"""Spark-native engagement analytics for question-and-answer site dumps.

The package turns a site's raw XML dump (posts, comments, users, votes,
badges, tags, post links and edit history) into typed, labelled tables and
reports on how people engage with the site.  Everything is a function from
DataFrames (or paths) to DataFrames; importing the package starts nothing.

Layout:

* ``sources``   -- readers: the typed Parquet tables, the line-oriented XML
  dump reader, Spark's native XML source, storage listings.
* ``functions`` -- column-level helpers: code labels, snapshot selection,
  ratios, tag parsing.
* ``operators`` -- joins, yearly reports, data-quality checks, rankings,
  graph algorithms, sessions, estimates and models.
* ``plans``     -- multi-step jobs that write tables: the dump ETL, exports,
  warehouse loads and keyed merges.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one entry point per report, taking ``(spark, base_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
