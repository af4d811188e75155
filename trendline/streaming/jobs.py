"""Streaming versions of the counting and deduplication jobs.

* ``start_dedupe_stream``: the log with each search once, first delivery kept,
  however late a copy arrives.
* ``start_interest_counts_stream``: searches per UTC day and keyword, each search
  once, on the day of its earliest copy, however late that arrives.
* ``start_related_counts_stream``: sessions holding both a keyword and another
  term, kept current as searches (late ones included) join their sessions.

What must be known of earlier searches lies in Spark's keyed state, so a batch costs as
much as it brings, whatever came before.

Each ``start_*`` returns the running ``StreamingQuery``; ``*_table`` reads the
current result from the job's output folder.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendline.functions.dates import utc_date
from trendline.keywords import KeywordSet
from trendline.operators.dedupe import FIRST_DELIVERY_ORDER
from trendline.streaming.batch_log import BatchLog

EVENT_SCHEMA = ("event_id bigint, session_id bigint, ts timestamp, received_at timestamp, "
                "term string, geo string, category_id int, search_type string")


def log_stream(spark: SparkSession, path: str, schema: StructType | str = EVENT_SCHEMA,
               files_per_batch: int | None = None) -> DataFrame:
    """The search log as a stream of Parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(df: DataFrame, process, checkpoint: str, available_now: bool,
           output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(process).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- deduplication

def dedupe_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, out, EVENT_SCHEMA)


def start_dedupe_stream(events: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Append only first deliveries of each ``event_id`` to the table at ``out``.

    Within a micro-batch the copy with the earliest ``received_at`` wins; copies
    of ids already in the table are dropped, however late they arrive.  The stream
    remembers ids alone, not the rows they came with.
    """
    table = dedupe_log(events.sparkSession, out)
    order = [*FIRST_DELIVERY_ORDER, *(c for c in events.columns if c not in (*FIRST_DELIVERY_ORDER, "event_id"))]
    # An id passes once, in the batch that brings its first copies; the rows of that batch stand beside it.
    new_ids = events.select("event_id").dropDuplicates().withColumn("copy", F.lit(None))
    copies = events.select("event_id", F.struct(*order).alias("copy"))

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.groupBy("event_id").agg(F.min("copy").alias("first"), F.count_if(F.col("copy").isNull()).alias("new"))
                  .where(F.col("new") > 0).select("event_id", "first.*"))
        table.write(firsts, batch_id)

    return _start(copies.unionByName(new_ids), process, checkpoint, available_now)


def dedupe_table(spark: SparkSession, out: str) -> DataFrame:
    return dedupe_log(spark, out).read().drop("batch_id")


# ---------------------------------------------------------------- interest counts

CHANGES_SCHEMA = "date date, keyword string, change long"


def start_interest_counts_stream(events: DataFrame, keywords: Sequence[str] | KeywordSet,
                                 out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep searches per UTC day and keyword current in the table at ``out``.

    Copies of a search (same ``event_id`` and keyword) count once, on the day of the earliest
    ``ts`` among them; a late copy with an earlier one moves the search.  Each micro-batch writes
    by how much it changes the days it touches; the table adds the changes up.
    """
    table = BatchLog(events.sparkSession, out, CHANGES_SCHEMA)
    # All rows of a batch have the same current time, so what was known before it is what has an earlier one.
    found = (events.where(F.col("term").isin(list(KeywordSet.of(keywords).keywords)) & F.col("ts").isNotNull())
             .select("event_id", F.col("term").alias("keyword"), F.unix_date(utc_date("ts")).alias("day"),
                     F.current_timestamp().alias("batch"))
             .groupBy("event_id", "keyword")
             .agg(F.collect_set(F.struct("day", "batch")).alias("seen"), F.max("batch").alias("latest")))
    known = F.array_min(F.filter("seen", lambda copy: copy["batch"] < F.col("latest")))["day"]
    days = found.select("keyword", F.array_min("seen")["day"].alias("day"), known.alias("known"))
    counted = F.struct(F.col("day"), F.lit(1).alias("change"))
    taken_back = F.struct(F.col("known").alias("day"), F.lit(-1).alias("change"))
    changes = (days.where(F.col("known").isNull() | (F.col("day") < F.col("known")))
               .select("keyword", F.inline(F.when(F.col("known").isNull(), F.array(counted))
                                           .otherwise(F.array(counted, taken_back)))))

    def process(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy(F.date_from_unix_date("day").alias("date"), "keyword")
                    .agg(F.sum("change").alias("change")), batch_id)

    return _start(changes, process, checkpoint, available_now, output_mode="update")


def interest_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Current searches per day and keyword; days that lost all their searches have no row."""
    return (BatchLog(spark, out, CHANGES_SCHEMA).read().groupBy("date", "keyword")
            .agg(F.sum("change").alias("searches")).where(F.col("searches") > 0))


# ---------------------------------------------------------------- related counts

INCREMENTS_SCHEMA = "source_keyword string, query string, sessions long"


def start_related_counts_stream(events: DataFrame, keywords: Sequence[str] | KeywordSet,
                                out: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Keep session co-occurrence counts of keywords and other terms current.

    Each session remembers its terms.  A late search joins its session whenever it arrives, and
    each micro-batch writes by how much it raises the count of each ``(source_keyword, query)``.
    The table sums the increments.
    """
    increments = BatchLog(events.sparkSession, f"{out}/increments", INCREMENTS_SCHEMA)
    # All rows of a batch have the same current time, so the terms known before it are those with an earlier one.
    sessions = (events.where(F.col("term").isNotNull())
                .select("session_id", "term", F.current_timestamp().alias("batch")).groupBy("session_id")
                .agg(F.collect_set(F.struct("term", "batch")).alias("seen"), F.max("batch").alias("latest")))
    known = F.filter("seen", lambda search: search["batch"] < F.col("latest"))["term"]
    terms = (sessions.select(F.array_distinct(F.col("seen")["term"]).alias("terms"), known.alias("known"))
             .select("terms", "known", F.array_except("terms", "known").alias("new")).where(F.size("new") > 0))
    tracked = F.array(*[F.lit(k) for k in KeywordSet.of(keywords).keywords]).cast("array<string>")

    def with_terms(keywords_of: str, others: str) -> Column:
        return F.transform(F.array_intersect(keywords_of, tracked),
                           lambda k: F.struct(k.alias("source_keyword"), F.col(others).alias("others")))

    formed = (terms.select(F.inline(F.concat(with_terms("new", "terms"), with_terms("known", "new"))))
              .select("source_keyword", F.explode("others").alias("query"))
              .where(F.col("query") != F.col("source_keyword")))

    def process(batch: DataFrame, batch_id: int) -> None:
        increments.write(batch.groupBy("source_keyword", "query").agg(F.count(F.lit(1)).alias("sessions")), batch_id)

    return _start(formed, process, checkpoint, available_now, output_mode="update")


def related_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Current sessions per ``(source_keyword, query)``: the sum of all increments."""
    return (BatchLog(spark, f"{out}/increments", INCREMENTS_SCHEMA).read()
            .groupBy("source_keyword", "query").agg(F.sum("sessions").alias("sessions")))
