"""Jobs over the text log (``wc-input``): tokens, windowed counts, alerts, reports.

Each function takes the session and the folder holding the tables
(``line_log.parquet``, ...) and returns a DataFrame. Functions that publish
(write a log folder) also take ``out_dir``; without it they write under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.codecs import encode_long
from eventide.functions.messages import alert_message
from eventide.functions.text import WINDOW_SECONDS, line_tokens, token_count, utf8_bytes, window_start
from eventide.operators.windows import (
    mark_late, record_tokens, text_records, tumbling_count, windowed_counts,
    windowed_counts_of,
)
from eventide.operators.common import materialize
from eventide.operators.transforms import publish_counts, threshold_filter
from eventide.plans.common import Run, one_row, top_k_per_group
from eventide.schemas import ALERT_TOPIC, COUNT_TOPIC
from eventide.sources.logs import read_log, write_log

#: Alert threshold: a final window count at or above it raises an alert.
ALERT_LIMIT = 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "line_log")


def decode_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct text record: gateway and line decoded as UTF-8, kept exactly."""
    return text_records(_lines(spark, data_dir)).select(
        "log_partition", "log_offset", "record_ts", "gateway", "line")


def line_tokens_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every distinct record: position and lower-cased word."""
    return record_tokens(text_records(_lines(spark, data_dir)))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic word count over the whole log: tokens and records per word."""
    # Sorted words have their repeats side by side, so a word is new to its record where the word before it differs.
    # One count per word is then all that a task holds, however many records it reads.
    words = text_records(_lines(spark, data_dir)).select(F.sort_array(line_tokens("line")).alias("words"))
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), "words"), F.lit(1), F.size("words"))
    tokens = words.select(F.inline(F.arrays_zip(F.col("words").alias("word"), before.alias("before"))))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("tokens"),
                                      F.count_if(~F.col("word").eqNullSafe(F.col("before"))).alias("records"))


def window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token per word and 10-second window: open windows and late records included."""
    tokens = record_tokens(text_records(_lines(spark, data_dir)))
    return tumbling_count(tokens)


def windowed_word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts per word and closed window, after dropping late records."""
    return windowed_counts(_lines(spark, data_dir))["final"]


def count_log_records(counts: DataFrame) -> DataFrame:
    """Window counts as count-log records: word as UTF-8 key, 8-byte count, ``last_ts``."""
    return publish_counts(counts.withColumn("record_ts", F.col("last_ts")).withColumn(
        "topic", F.lit(COUNT_TOPIC)), keep=["topic", "record_ts"])


def windowed_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: text log to final per-window counts, published as a count log.

    Writes ``result`` (the counts), ``count_log`` (published records) and
    ``report`` (the one-row run report) under the run folder.
    """
    run = Run(spark, "windowed_word_count", out_dir)
    log = _lines(spark, data_dir)
    # Decode once; the counts and the run report both read the checkpoint.
    records = materialize(text_records(log))
    parts = windowed_counts_of(records)
    result = run.write(parts["final"], "result")
    write_log(count_log_records(result), run.path("count_log"))
    run.write(_run_report(spark, log, parts["records"], parts["marked"], result), "report")
    return result


def late_line_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the windowed count drops as late, with their clock and token count."""
    marked = mark_late(text_records(_lines(spark, data_dir)))
    return marked.where("late").select(
        "log_partition", "log_offset", "record_ts", "window_start", "clock",
        token_count("line").alias("tokens"))


def late_line_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Side output of late data, written to its own folder."""
    run = Run(spark, "late_line_records", out_dir)
    return run.write(late_line_records_table(spark, data_dir), "late_records")


def text_to_alerts_table(spark: SparkSession, data_dir: str, limit: int = ALERT_LIMIT) -> DataFrame:
    """Alerts on final per-window counts of ``limit`` or more, straight from the text log."""
    final = windowed_word_count_table(spark, data_dir)
    return threshold_filter(final, "count", limit).select(
        "word", "window_start", "count", alert_message("word", "count").alias("message"))


def text_to_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chained job: text log to alerts, published to an alert log keyed by word."""
    run = Run(spark, "text_to_alerts", out_dir)
    result = run.write(text_to_alerts_table(spark, data_dir), "result")
    write_log(result.select(utf8_bytes("word").alias("record_key"),
                            utf8_bytes("message").alias("payload")), run.path("alert_log"),
              topic=ALERT_TOPIC)
    return result


def word_alert_episodes(spark: SparkSession, data_dir: str, limit: int = ALERT_LIMIT) -> DataFrame:
    """Alerts as incidents: one row per unbroken run of alerting windows of a word.

    A word has one row per window by now, so its share of a task grows with time, not with traffic.
    """
    alerting = threshold_filter(windowed_word_count_table(spark, data_dir), "count", limit)
    nth = F.row_number().over(Window.partitionBy("word").orderBy("window_start"))
    # Neighbouring windows rise in step with their number, so the difference names their run.
    episode = F.unix_seconds("window_start") - nth * WINDOW_SECONDS
    return alerting.withColumn("episode", episode).groupBy("word", "episode").agg(
        F.min("window_start").alias("start_ts"), F.max("window_end").alias("end_ts"),
        F.count(F.lit(1)).alias("windows"), F.sum("count").alias("tokens"),
        F.max("count").alias("peak_count")).drop("episode")


def word_spike_alerts_table(spark: SparkSession, data_dir: str, limit: int = ALERT_LIMIT,
                            times: int = 3) -> DataFrame:
    """Final counts of ``limit`` or more that are ``times`` the word's average in its earlier windows."""
    earlier = Window.partitionBy("word").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = windowed_word_count_table(spark, data_dir).select(
        "word", "window_start", "count", F.count(F.lit(1)).over(earlier).alias("earlier_windows"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier_count"))
    surges = F.col("count") * F.col("earlier_windows") >= times * F.col("earlier_count")
    return threshold_filter(counts, "count", limit).where(surges).withColumn(
        "message", alert_message("word", "count"))


def word_spike_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert on words that surge, so that common words don't alert all day; published keyed by word."""
    run = Run(spark, "word_spike_alerts", out_dir)
    result = run.write(word_spike_alerts_table(spark, data_dir), "result")
    write_log(result.select(utf8_bytes("word").alias("record_key"), utf8_bytes("message").alias("payload")),
              run.path("alert_log"), topic=ALERT_TOPIC)
    return result


def late_count_corrections_table(spark: SparkSession, data_dir: str, limit: int = ALERT_LIMIT) -> DataFrame:
    """True counts of the closed windows that lost late text, beside what was emitted for them."""
    tokens = record_tokens(mark_late(text_records(_lines(spark, data_dir))), ["record_ts", "late"])
    counted = tokens.groupBy("word", window_start("record_ts").alias("window_start")).agg(
        F.count_if(~F.col("late")).alias("emitted_count"), F.count_if("late").alias("late_tokens"),
        F.count(F.lit(1)).alias("corrected_count"), F.max("record_ts").alias("last_ts"))
    return counted.where(F.col("late_tokens") > 0).withColumn(
        "missed_alert", (F.col("emitted_count") < limit) & (F.col("corrected_count") >= limit))


def late_count_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correction job: publish the true counts of windows that lost late text as a count log."""
    run = Run(spark, "late_count_corrections", out_dir)
    result = run.write(late_count_corrections_table(spark, data_dir), "result")
    write_log(count_log_records(result.withColumnRenamed("corrected_count", "count")), run.path("count_log"))
    return result


def publish_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish final counts as count-log records and return them beside their word and window."""
    run = Run(spark, "publish_window_counts", out_dir)
    final = windowed_word_count_table(spark, data_dir)
    published = final.select("word", "window_start", utf8_bytes("word").alias("record_key"),
                             encode_long("count").alias("payload"),
                             F.col("last_ts").alias("record_ts"))
    result = run.write(published, "result")
    write_log(result.withColumn("topic", F.lit(COUNT_TOPIC)), run.path("count_log"))
    return result


def window_top_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each window (ties: word ascending)."""
    counts = window_word_counts(spark, data_dir)
    ranked = top_k_per_group(counts, ["window_start"],
                             [F.col("count").desc(), F.col("word").asc()], k,
                             spread=F.col("word"))
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "count")


def window_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window traffic: lines, nulls, bytes, tokens, distinct words, gateways, late records."""
    records = text_records(_lines(spark, data_dir)).withColumn(
        "window_start", window_start("record_ts"))
    marked = mark_late(records.drop("window_start"))
    late = (marked.where("late").groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("late_records")))
    per_record = records.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
        F.sum(token_count("line")).alias("tokens"),
        F.count_distinct("gateway").alias("gateways"),
    )
    words = (record_tokens(records, ["window_start"]).select("window_start", "word").distinct()
             .groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_words")))
    out = (per_record.join(words, "window_start", "left").join(late, "window_start", "left"))
    return out.select("window_start", "lines", "null_lines", "value_bytes", "tokens",
                      F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"),
                      "gateways",
                      F.coalesce("late_records", F.lit(0)).alias("late_records"))


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words per window (mergeable, no exact sets)."""
    tokens = record_tokens(text_records(_lines(spark, data_dir)))
    return (tokens.groupBy(window_start("record_ts").alias("window_start"))
            .agg(F.approx_count_distinct("word", rsd).alias("approx_words")))


def heavy_hitter_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with their counts.

    Per-word counts come from a hash aggregate with map-side combining, so
    the result is exact while staying one shuffle of (word, partial count).
    """
    tokens = record_tokens(text_records(_lines(spark, data_dir)))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = tokens.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(support))


def word_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: first and last record time, tokens and distinct gateways."""
    tokens = record_tokens(text_records(_lines(spark, data_dir)),
                           ["log_partition", "log_offset", "record_ts", "gateway"])
    return tokens.groupBy("word").agg(
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("gateway").alias("gateways"))


def gateway_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending gateway: lines, bytes, tokens, late and tokenless lines, share of lines."""
    records = text_records(_lines(spark, data_dir))
    late = (mark_late(records).where("late").groupBy("gateway")
            .agg(F.count(F.lit(1)).alias("late_records")))
    per_gateway = records.groupBy("gateway").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
        F.sum(token_count("line")).alias("tokens"),
        F.count_if(token_count("line") == 0).alias("tokenless_lines"),
    )
    total = records.select(F.count(F.lit(1))).scalar()
    joined = per_gateway.join(late, per_gateway["gateway"].eqNullSafe(late["gateway"]), "left")
    return joined.select(per_gateway["gateway"], "lines", "value_bytes", "tokens",
                         F.coalesce("late_records", F.lit(0)).alias("late_records"),
                         "tokenless_lines",
                         (F.col("lines") / total).cast("double").alias("share"))


def word_count_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row run report: records in, copies, nulls, tokens, late, emitted and open."""
    log = _lines(spark, data_dir)
    parts = windowed_counts_of(materialize(text_records(log)))
    return _run_report(spark, log, parts["records"], parts["marked"], parts["final"])


def _run_report(spark: SparkSession, log: DataFrame, records: DataFrame, marked: DataFrame,
                final: DataFrame) -> DataFrame:
    """The run report from the job's own tables, in four small aggregate passes.

    Every token is late, emitted or still open, so the open tokens are what
    remains of all tokens after the late and the emitted ones.
    """
    tokens = token_count("line")
    rec = records.select(F.struct(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(F.col("line").isNotNull() & (tokens == 0)).alias("tokenless_lines"),
        F.coalesce(F.sum(tokens), F.lit(0)).alias("tokens"))).scalar()
    late = marked.where("late").select(F.struct(
        F.count(F.lit(1)).alias("late_records"),
        F.coalesce(F.sum(tokens), F.lit(0)).alias("late_tokens"))).scalar()
    emitted = final.select(F.struct(
        F.count(F.lit(1)).alias("emitted_windows"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("emitted_tokens"))).scalar()
    rows = log.select(F.count(F.lit(1))).scalar()
    report = one_row(spark, rec=rec, late=late, win=emitted, rows=rows)
    return report.select(
        F.col("rec.records").cast("long").alias("records"),
        (F.col("rows") - F.col("rec.records")).cast("long").alias("landing_copies"),
        F.col("rec.null_lines").cast("long").alias("null_lines"),
        F.col("rec.tokenless_lines").cast("long").alias("tokenless_lines"),
        F.col("rec.tokens").cast("long").alias("tokens"),
        F.col("late.late_records").cast("long").alias("late_records"),
        F.col("late.late_tokens").cast("long").alias("late_tokens"),
        F.col("win.emitted_windows").cast("long").alias("emitted_windows"),
        F.col("win.emitted_tokens").cast("long").alias("emitted_tokens"),
        (F.col("rec.tokens") - F.col("late.late_tokens") - F.col("win.emitted_tokens"))
        .cast("long").alias("open_tokens"),
    )
