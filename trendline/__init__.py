"""trendline: search-interest analytics on Spark.

The package turns a search log, or the interest series and related-query lists a
trend service returned, into 0-100 interest series, related-query scores, cleaned
raw/silver/gold layers, data-quality reports and dashboard figures.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.

Layout:

* ``sources``   - reading and writing tables (Parquet, headered CSV, table formats)
* ``functions`` - column expressions: date parsing, scoring, leading keyword
* ``operators`` - reshaping, analytics, quality rules, related queries,
                  interest series, deduplication
* ``plans``     - composite jobs (landing, silver, gold, daily refresh) and
                  ready-made queries over a folder of tables
* ``streaming`` - Structured Streaming versions of the counting jobs
"""

from trendline.keywords import TRACKED_KEYWORDS, KeywordSet

__all__ = ["TRACKED_KEYWORDS", "KeywordSet"]
