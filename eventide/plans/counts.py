"""Jobs over the published count log (``wc-output``): decoding, alerts and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codecs import count_value_problem, decode_long
from eventide.functions.messages import alert_message, rule_violation_message
from eventide.functions.text import utc_hour, utf8, utf8_bytes, window_start
from eventide.operators.transforms import threshold_filter
from eventide.plans.common import Run
from eventide.plans.wordcount import ALERT_LIMIT, windowed_word_count_table
from eventide.schemas import ALERT_TOPIC
from eventide.sources.logs import distinct_records, read_log, write_log


def _count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_log(spark, data_dir, "count_log"))


def decode_counts(records: DataFrame) -> DataFrame:
    """Count records whose payload is 8 bytes, as ``(word, count)`` with their position."""
    return records.where(count_value_problem("payload").isNull()).select(
        "log_partition", "log_offset", "record_ts", utf8("record_key").alias("word"),
        decode_long("payload").alias("count"))


def count_quarantine(records: DataFrame) -> DataFrame:
    """Count records whose value cannot be a count, with the payload size and reason."""
    problem = count_value_problem("payload")
    return records.where(problem.isNotNull()).select(
        "log_partition", "log_offset", "record_key",
        F.octet_length("payload").cast("int").alias("value_bytes"), problem.alias("reason"))


def ingest_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded count records; undecodable ones are left out."""
    return decode_counts(_count_records(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the count log into a table and quarantine undecodable records."""
    run = Run(spark, "ingest_counts", out_dir)
    records = _count_records(spark, data_dir)
    run.write(count_quarantine(records), "quarantine")
    return run.write(decode_counts(records), "counts")


def count_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a null payload or one that is not exactly 8 bytes."""
    return count_quarantine(_count_records(spark, data_dir))


def alerts_of_counts(counts: DataFrame, limit: int = ALERT_LIMIT) -> DataFrame:
    """One alert per count record at or above ``limit``."""
    return threshold_filter(counts, "count", limit).select(
        "log_partition", "log_offset", "word", "count",
        alert_message("word", "count").alias("message"))


def word_count_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for published counts of five or more."""
    return alerts_of_counts(ingest_counts_table(spark, data_dir))


def word_count_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole alert job: quarantine, alert log keyed by word, rule-violation report."""
    run = Run(spark, "word_count_alerts", out_dir)
    records = _count_records(spark, data_dir)
    run.write(count_quarantine(records), "quarantine")
    alerts = run.write(alerts_of_counts(decode_counts(records)), "alerts")
    write_log(alerts.select(utf8_bytes("word").alias("record_key"),
                            utf8_bytes("message").alias("payload")), run.path("alert_log"),
              topic=ALERT_TOPIC)
    run.write(alerts.select("log_partition", "log_offset",
                            rule_violation_message("word", "count").alias("line")), "report")
    return alerts


def alert_counts_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word with alerts: how many, the largest count, first and last record time."""
    counts = ingest_counts_table(spark, data_dir).where(F.col("count") >= ALERT_LIMIT)
    return counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("count").alias("max_count"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))


def approx_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each word's published counts."""
    counts = ingest_counts_table(spark, data_dir).where(F.col("word").isNotNull())
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    agg = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("word", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def count_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published window counts against counts recomputed from the text log.

    For a (word, window) published more than once the latest publication
    (by record time, then position) counts. Lists each pair present on one
    side only or with different counts; null words never match.
    """
    published = ingest_counts_table(spark, data_dir)
    order = F.struct("record_ts", "log_partition", "log_offset")
    latest = (published.groupBy("word", window_start("record_ts").alias("window_start"))
              .agg(F.max_by("count", order).alias("published_count")))
    computed = windowed_word_count_table(spark, data_dir).select(
        F.col("word").alias("c_word"), F.col("window_start").alias("c_window"),
        F.col("count").alias("computed_count"))
    joined = latest.join(computed, (latest["word"] == computed["c_word"])
                         & (latest["window_start"] == computed["c_window"]), "full_outer")
    differs = (latest["word"].isNull() | computed["c_word"].isNull()
               | (F.col("published_count") != F.col("computed_count")))
    return joined.where(differs).select(
        F.coalesce(latest["word"], computed["c_word"]).alias("word"),
        F.coalesce(latest["window_start"], computed["c_window"]).alias("window_start"),
        "published_count", "computed_count")


def count_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trend of disagreements between the published count log and the text log.

    Per UTC hour of the window start: windows published but not computed,
    computed but not published, published with another count, and the total
    absolute difference of the counts that disagree. A steady non-zero trend
    points at an upstream counter that drops or double-counts records.
    """
    diffs = count_log_reconcile(spark, data_dir)
    gap = F.abs(F.coalesce("published_count", F.lit(0)) - F.coalesce("computed_count", F.lit(0)))
    return diffs.groupBy(utc_hour("window_start").alias("hour")).agg(
        F.count_if(F.col("computed_count").isNull()).alias("only_published"),
        F.count_if(F.col("published_count").isNull()).alias("only_computed"),
        F.count_if(F.col("published_count").isNotNull() & F.col("computed_count").isNotNull())
         .alias("different_counts"),
        F.sum(gap).cast("long").alias("count_gap"))
