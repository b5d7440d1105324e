"""Streaming word counts with the exact per-partition lateness rule.

Spark's watermark is one global clock that moves between micro-batches, so it
drops fewer late records than a per-partition stream time. To give the same
result as the batch job, whatever the file splits, this job keeps its own
small state (see :mod:`eventide.streaming.common`):

* ``clocks``: per log partition, the highest ``record_ts`` of its
  token-bearing records so far and the highest offset processed. Each
  partition must be delivered in offset order across micro-batches, as a log
  consumer reads it. A landing copy arriving later is skipped. A record that
  arrives behind its partition's processed offset for the first time cannot be
  counted in order any more, so it is written to the folder ``out_of_order``.
* ``windows``: kept-token counts per ``(word, window)`` not yet emitted (in
  ``final`` mode) or all of them (in ``running`` mode).

Within a micro-batch, the clock of each record comes from the blocked running
maximum of :mod:`eventide.operators.ordered`, started from the stored clock.

``final`` mode emits a window once every known partition's clock has passed
its end: no later record can then add to it without being late. At the end
of a bounded run (``flush=True``) the windows closed by the highest record
time of all partitions are emitted as well, which is the batch job's closing
rule; windows still open are kept for the next run.

``metrics`` has one row per micro-batch: what came in, what was dropped and what was
emitted. It is written last, so its newest version also tells which micro-batches are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codecs import encode_long
from eventide.functions.messages import alert_message
from eventide.functions.text import (
    WINDOW_SECONDS, line_tokens, token_count, utf8, utf8_bytes, window_end, window_start,
)
from eventide.operators.common import broadcast_if_small
from eventide.operators.ordered import OFFSET_BLOCK, offset_block, running_max_before
from eventide.operators.transforms import tap
from eventide.schemas import ALERT_TOPIC, COUNT_TOPIC, ENVELOPE
from eventide.sources.logs import as_log
from eventide.streaming.common import (
    SeenRecords, VersionedTable, batch_output, read_outputs, run_until_caught_up, table_stream, versions,
)

CLOCKS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("clock", T.TimestampType()), T.StructField("max_offset", T.LongType()),
])
WINDOWS = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("count", T.LongType()), T.StructField("last_ts", T.TimestampType()),
])
FINAL = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("count", T.LongType()),
    T.StructField("last_ts", T.TimestampType()),
])
ALERTS = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("count", T.LongType()), T.StructField("message", T.StringType()),
])
#: Figures of one micro-batch; their sums are those of the batch job's run report.
METRICS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "batch", "records", "landing_copies", "null_lines", "tokenless_lines", "tokens", "late_records",
    "late_tokens", "emitted_windows", "emitted_tokens")])


def _line_metrics() -> list[Column]:
    late = F.col("late")
    return [F.count(F.lit(1)).alias("records"), F.count_if(F.col("line").isNull()).alias("null_lines"),
            F.count_if(F.col("line").isNotNull() & (F.col("tokens") == 0)).alias("tokenless_lines"),
            F.sum("tokens").alias("tokens"), F.count_if(late).alias("late_records"),
            F.sum(F.when(late, F.col("tokens"))).alias("late_tokens")]


class WordCountStream:
    """State and micro-batch logic of the streaming word count.

    ``partitions`` lists the (topic, log_partition) pairs of the input log,
    as a log consumer learns them from the topic's metadata; windows are
    emitted only once all of them have a clock past the window's end.
    ``publish`` gets the records of every log that a micro-batch wrote, with the topic's name, for
    example to send them to a broker. A micro-batch that is done again hands them over again.
    """

    def __init__(self, spark: SparkSession, root: str, mode: str = "final",
                 partitions: DataFrame | None = None, alert_limit: int | None = None,
                 window_seconds: int = WINDOW_SECONDS, block_size: int = OFFSET_BLOCK,
                 publish: Callable[[DataFrame, str], None] | None = None):
        if mode not in ("final", "running"):
            raise ValueError("mode must be 'final' or 'running'")
        self.spark = spark
        self.root = root
        self.mode = mode
        self.alert_limit = alert_limit
        self.window_seconds = window_seconds
        self.block_size = block_size
        self.clocks = VersionedTable(spark, f"{root}/state/clocks", CLOCKS)
        self.windows = VersionedTable(spark, f"{root}/state/windows", WINDOWS)
        self.partitions = partitions
        self.publish = publish
        self.seen = SeenRecords(spark, root)

    # -- one micro-batch -------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; the micro-batch is cached as it feeds several writes."""
        batch.persist()
        try:
            self._process(batch, float(batch_id))
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, version: float) -> None:
        if any(v != int(v) and v < version for v in versions(self.spark, self.clocks.folder)):
            if batch.isEmpty():
                return
            raise RuntimeError("the input was declared complete, so its last windows are out; "
                               "start a new output folder for more input")
        clocks = self.clocks.read_before(version)
        windows = self.windows.read_before(version)
        lines = self._judged(self.seen.new_records(batch, version), clocks).persist()
        try:
            # Every line passes the tap once, on its way to the few that came out of order.
            tapped, came_in = tap(lines, f"lines {version}", *_line_metrics())
            tapped.where("behind").select(*batch.columns).write.mode("overwrite").parquet(
                batch_output(self.root, "out_of_order", version))
            figures = {**came_in.get, "rows": batch.count()}
            fresh = lines.where("NOT behind")
            tokens = fresh.where("NOT late").select("record_ts", F.explode(line_tokens("line")).alias("word"))
            counted = tokens.groupBy("word", window_start("record_ts", self.window_seconds)
                                     .alias("window_start")).agg(
                F.count(F.lit(1)).alias("count"), F.max("record_ts").alias("last_ts"))
            merged = (windows.unionByName(counted).groupBy("word", "window_start")
                      .agg(F.sum("count").cast("long").alias("count"), F.max("last_ts").alias("last_ts")))

            progress = fresh.groupBy("topic", "log_partition").agg(
                F.max(F.when(F.col("tokens") > 0, F.col("record_ts"))).alias("b_clock"),
                F.max("log_offset").alias("b_offset"))
            new_clocks = (clocks.join(progress, ["topic", "log_partition"], "full_outer")
                          .select("topic", "log_partition",
                                  F.greatest("clock", "b_clock").alias("clock"),
                                  F.greatest("max_offset", "b_offset").alias("max_offset")))
            new_clocks = self.clocks.write(new_clocks, version)
            if self.mode == "running":
                self.windows.write(merged, version)
            else:
                # The merged windows feed both the emitted output and the next state.
                merged = merged.persist()
                try:
                    figures |= self._emit(merged, self._emission_clock(new_clocks), version)
                finally:
                    merged.unpersist()
            self._report(int(version), version, figures)
        finally:
            lines.unpersist()

    def run_next(self, records: DataFrame) -> None:
        """One scheduled run over the next records of the log, without a stream.

        It continues from what the last complete run stored. Records that an earlier run has read change nothing.
        """
        done = versions(self.spark, f"{self.root}/metrics")
        self.process(records, int(done[-1]) + 1 if done else 0)

    def _judged(self, records: DataFrame, clocks: DataFrame) -> DataFrame:
        """New records with their ``line``, its ``tokens``, and whether they came ``behind`` or are ``late``."""
        known = broadcast_if_small(clocks).select("topic", "log_partition", "max_offset", F.col("clock").alias("stored"))
        lines = records.join(known, ["topic", "log_partition"], "left").select(
            *records.columns, "stored", utf8("payload").alias("line"),
            F.coalesce(F.col("log_offset") <= F.col("max_offset"), F.lit(False)).alias("behind"))
        lines = lines.withColumn("tokens", F.coalesce(token_count("line"), F.lit(0)))
        # Only lines with tokens, in order, move the clock.
        moves = F.when((F.col("tokens") > 0) & ~F.col("behind"), F.col("record_ts"))
        clocked = running_max_before(lines.withColumn("moves", moves), ["topic", "log_partition"], ["log_offset"],
                                     offset_block("log_offset", self.block_size), "moves", "clock")
        late = moves.isNotNull() & (window_end("record_ts", self.window_seconds) <= F.greatest("clock", "stored"))
        return clocked.withColumn("late", F.coalesce(late, F.lit(False))).drop("moves", "clock", "stored")

    def _report(self, number: int, version: float, figures: dict) -> None:
        """Write the micro-batch's row of ``metrics``, which completes it."""
        figures = {"batch": number, "landing_copies": figures.get("rows", 0) - figures.get("records", 0), **figures}
        row = tuple(int(figures.get(f.name) or 0) for f in METRICS)
        self.spark.createDataFrame([row], METRICS).coalesce(1).write.mode("overwrite").parquet(
            batch_output(self.root, "metrics", version))

    def _emission_clock(self, clocks: DataFrame):
        """Lowest clock over all partitions; null while any partition has none."""
        if self.partitions is not None:
            clocks = self.partitions.select("topic", "log_partition").join(
                clocks, ["topic", "log_partition"], "left")
        return clocks.select(
            F.when(F.count_if(F.col("clock").isNull()) == 0, F.min("clock"))).scalar()

    def _emit(self, merged: DataFrame, threshold, version: float) -> dict:
        """Write and publish the windows closed by ``threshold``, keep the others, and tell what went out."""
        size = F.make_dt_interval(secs=F.lit(self.window_seconds))
        closes = F.coalesce((F.col("window_start") + size) <= threshold, F.lit(False))
        emitted = merged.where(closes).select(
            "word", "window_start", (F.col("window_start") + size).alias("window_end"),
            "count", "last_ts")
        emitted, went_out = tap(emitted, f"emitted {version}", F.count(F.lit(1)).alias("emitted_windows"),
                                F.sum("count").alias("emitted_tokens"))
        out = batch_output(self.root, "emitted", version)
        emitted.write.mode("overwrite").parquet(out)
        emitted = self.spark.read.schema(FINAL).parquet(out)
        self.windows.write(merged.join(emitted.select("word", "window_start"),
                                       ["word", "window_start"], "left_anti"), version)
        self._publish(emitted, version)
        return went_out.get

    def _publish(self, emitted: DataFrame, version: float) -> None:
        self._write_log(emitted.select(
            utf8_bytes("word").alias("record_key"), encode_long("count").alias("payload"),
            F.col("last_ts").alias("record_ts")), COUNT_TOPIC, "count_log", version)
        if self.alert_limit is not None:
            alerts = emitted.where(F.col("count") >= self.alert_limit).select(
                "word", "window_start", "count", alert_message("word", "count").alias("message"))
            alerts.write.mode("overwrite").parquet(batch_output(self.root, "alerts", version))
            self._write_log(alerts.select(utf8_bytes("word").alias("record_key"),
                                          utf8_bytes("message").alias("payload")), ALERT_TOPIC, "alert_log", version)

    def _write_log(self, records: DataFrame, topic: str, name: str, version: float) -> None:
        path = batch_output(self.root, name, version)
        as_log(records, topic, 2 * version).write.mode("overwrite").parquet(path)
        if self.publish is not None:
            self.publish(self.spark.read.schema(ENVELOPE).parquet(path), topic)

    # -- end of a bounded run ---------------------------------------------

    def flush(self) -> None:
        """Declare the input complete and emit the windows closed by its highest record time.

        More input is refused from then on. A call that was stopped is done again by the next one, from
        the state before it; once it is through, further calls change nothing.
        """
        done = [v for v in versions(self.spark, self.clocks.folder) if v == int(v)]
        if not done or self.mode != "final":
            return
        version = done[-1] + 0.5
        if version in versions(self.spark, f"{self.root}/metrics"):
            return
        clocks = self.clocks.write(self.clocks.read_before(version), version)
        figures = self._emit(self.windows.read_before(version), clocks.select(F.max("clock")).scalar(), version)
        self._report(int(done[-1]) + 1, version, figures)

    # -- results ------------------------------------------------------------

    def final_counts(self) -> DataFrame:
        return read_outputs(self.spark, self.root, "emitted", FINAL)

    def final_counts_by_run(self) -> DataFrame:
        """The final counts with the number of the scheduled run, from 1, that emitted them."""
        version = F.regexp_extract("_metadata.file_path", r"/v=(\d+)/", 1).cast("long")
        return self.final_counts().select("*", (version / 2 + 1).cast("int").alias("run"))

    def alerts(self) -> DataFrame:
        return read_outputs(self.spark, self.root, "alerts", ALERTS)

    def metrics(self) -> DataFrame:
        return read_outputs(self.spark, self.root, "metrics", METRICS)

    def running_counts(self) -> DataFrame:
        return self.windows.latest()


def run_word_count_stream(spark: SparkSession, source: DataFrame, root: str, mode: str = "final",
                          partitions: DataFrame | None = None, alert_limit: int | None = None,
                          flush: bool = True,
                          publish: Callable[[DataFrame, str], None] | None = None) -> WordCountStream:
    """Run the streaming word count over ``source`` until it has caught up.

    ``source`` is a streaming DataFrame in the envelope schema. Progress and
    state are kept under ``root``; calling again with the same ``root``
    resumes where the last run stopped. ``flush`` declares that no more input
    will come; leave it out for every run but the last.
    """
    job = WordCountStream(spark, root, mode=mode, partitions=partitions, alert_limit=alert_limit, publish=publish)
    writer = source.writeStream.foreachBatch(job.process)
    run_until_caught_up(writer, f"{root}/checkpoint")
    if flush:
        job.flush()
    return job


def log_partitions(log: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """The (topic, log_partition) pairs of a log, as its consumers would list them."""
    parts = log.select("topic", "log_partition").distinct()
    if topics:
        parts = parts.where(F.col("topic").isin(list(topics)))
    return parts


__all__ = ["WordCountStream", "run_word_count_stream", "log_partitions", "table_stream"]
