"""Streaming jobs equal their batch forms across file splits, landing copies and a restart."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff, spark_rows
from eventide.operators.slots import board_locations
from eventide.plans import churn, counts, wordcount
from eventide.schemas import ENVELOPE_COLUMNS
from eventide.sources.logs import distinct_records, read_log
from eventide.streaming.churn import run_churn_stream
from eventide.streaming.common import table_stream
from eventide.streaming.logs import copy_log_stream, count_alert_stream, read_copied_log
from eventide.streaming.wordcount import log_partitions, run_word_count_stream


def _write_files(frame, landing, parts):
    """Write ``frame`` split by the ``part`` column into files with rising modification times."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(parts):
        chunk = frame[frame["part"] == p].drop(columns=["part"])
        chunk = chunk.assign(record_ts=chunk["record_ts"].dt.tz_localize("UTC"))
        path = os.path.join(landing, f"chunk-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path,
                       coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _split_by_offset(spark, data_dir, table, pieces=3):
    """Each partition's records cut into offset ranges; file k holds range k of every partition."""
    pdf = read_log(spark, data_dir, table).toPandas()
    rank = pdf.groupby("log_partition")["log_offset"].rank(method="dense", pct=True)
    pdf["part"] = (rank * pieces).clip(upper=pieces - 0.001).astype(int)
    copies = pdf[pdf["part"] == 0].head(50).assign(part=pieces)
    return pdf, copies


def test_word_count_stream_equals_batch(spark, sf001, scratch):
    pdf, copies = _split_by_offset(spark, sf001, "line_log")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "wc")
    _write_files(pdf, landing, [0, 1])
    parts = log_partitions(read_log(spark, sf001, "line_log"))
    run_word_count_stream(spark, table_stream(spark, landing), root, partitions=parts,
                          alert_limit=5, flush=False)
    import pandas as pd
    _write_files(pd.concat([pdf, copies]), landing, [0, 1, 2, 3])
    sent = []
    job = run_word_count_stream(spark, table_stream(spark, landing), root, partitions=parts, alert_limit=5,
                                flush=True, publish=lambda records, topic: sent.append((topic, records.count())))
    expected = wordcount.windowed_word_count_table(spark, sf001)
    assert not diff(spark_rows(job.final_counts()), spark_rows(expected))
    alerts = wordcount.text_to_alerts_table(spark, sf001)
    assert not diff(spark_rows(job.alerts()), spark_rows(alerts))
    assert {topic for topic, _ in sent} == {"wc-output", "wc-alert"} and sum(n for _, n in sent) > 0


def test_running_counts_stream_equals_batch(spark, sf001, scratch):
    pdf, _ = _split_by_offset(spark, sf001, "line_log", pieces=2)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "running")
    _write_files(pdf, landing, [0, 1])
    job = run_word_count_stream(spark, table_stream(spark, landing, max_files_per_trigger=1), root,
                                mode="running")
    from eventide.operators.windows import windowed_counts
    expected = windowed_counts(read_log(spark, sf001, "line_log"))["counts"].select(
        "word", "window_start", "count")
    got = job.running_counts().select("word", "window_start", "count")
    assert not diff(spark_rows(got), spark_rows(expected))


def test_churn_stream_equals_batch_across_restart(spark, sf001, scratch):
    pdf = read_log(spark, sf001, "slot_log").toPandas()
    cuts = pdf["record_ts"].quantile([0.33, 0.66]).tolist()
    pdf["part"] = (pdf["record_ts"] > cuts[0]).astype(int) + (pdf["record_ts"] > cuts[1]).astype(int)
    copies = pdf[pdf["part"] == 0].head(40).assign(part=3)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "churn")
    _write_files(pdf, landing, [0])
    run_churn_stream(spark, table_stream(spark, landing), root)
    import pandas as pd
    _write_files(pd.concat([pdf, copies]), landing, [0, 1, 2, 3])
    job = run_churn_stream(spark, table_stream(spark, landing, max_files_per_trigger=1), root)
    expected = churn.slot_transitions(spark, sf001).select(
        "board_id", "date", "type", "log_partition", "log_offset")
    got = job.events().select("board_id", "date", "type", "log_partition", "log_offset")
    assert not diff(spark_rows(got), spark_rows(expected))
    # Files were split by record time, so no slot's reading arrives behind a later one.
    assert spark.read.parquet(os.path.join(root, "out_of_order")).count() == 0
    # Brute force: each board's insertions in reading order; the fifth one raises the alert.
    inserts = {}
    for r in sorted(churn.slot_transitions(spark, sf001).where(
            "type <> 'REMOVE' AND board_id IS NOT NULL").collect(),
            key=lambda r: (r.record_ts, r.log_partition, r.log_offset)):
        inserts.setdefault(r.board_id, []).append(r.date)
    expected = {b: d[4] for b, d in inserts.items() if len(d) >= 5}
    got = {r.board_id: (r.date, r.message) for r in job.move_alerts().collect()}
    assert {b: d for b, (d, _) in got.items()} == expected
    assert all(m == f"Alert triggered for board: {b}; Moved 5times" for b, (_, m) in got.items())


def test_log_copy_and_count_alert_streams(spark, sf001, scratch):
    pdf, copies = _split_by_offset(spark, sf001, "count_log")
    import pandas as pd
    landing = os.path.join(scratch, "landing")
    _write_files(pd.concat([pdf, copies]), landing, [0, 1, 2, 3])
    target = os.path.join(scratch, "copy")
    copy_log_stream(table_stream(spark, landing, max_files_per_trigger=2), target,
                    os.path.join(scratch, "copy-checkpoint"))
    expected = distinct_records(read_log(spark, sf001, "count_log")).select(*ENVELOPE_COLUMNS)
    assert not diff(spark_rows(read_copied_log(spark, target)), spark_rows(expected))

    root = os.path.join(scratch, "alerts")
    count_alert_stream(table_stream(spark, landing, max_files_per_trigger=1), root)
    got = spark.read.parquet(os.path.join(root, "alerts")).select(
        "log_partition", "log_offset", "word", "count", "message")
    assert not diff(spark_rows(got), spark_rows(counts.word_count_alerts_table(spark, sf001)))
    assert spark.read.parquet(os.path.join(root, "quarantine")).where(
        F.col("reason").isNull()).count() == 0


def test_slot_audit_stream_equals_batch(spark, sf001, scratch):
    from eventide.streaming.logs import slot_audit_stream
    pdf, copies = _split_by_offset(spark, sf001, "slot_log", pieces=2)
    import pandas as pd
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "audit")
    _write_files(pd.concat([pdf, copies.assign(part=2)]), landing, [0, 1, 2])
    slot_audit_stream(table_stream(spark, landing, max_files_per_trigger=1), root)
    got = spark.read.parquet(os.path.join(root, "audit"))
    assert not diff(spark_rows(got.select("log_partition", "log_offset", "line")),
                    spark_rows(churn.slot_reading_audit_table(spark, sf001)))
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    assert not diff(spark_rows(quarantined.select("log_partition", "log_offset", "payload", "reason")),
                    spark_rows(churn.slot_payload_quarantine_table(spark, sf001)))


def test_late_readings_correct_earlier_events(spark, scratch):
    import datetime as dt
    import random
    import pandas as pd
    base = dt.datetime(2026, 3, 2)
    rng = random.Random(4)
    # Made-up readings of three slots, dealt to four files in no order.
    rows = []
    for offset, second in enumerate(rng.sample(range(4000), 120)):
        payload = '{"tester":"t","slotId":"s%d","boardId":"%s","loadDate":"d%d"}' % (
            rng.randrange(3), rng.choice(["", "", "A", "B"]), offset)
        rows.append({"topic": "slot-data", "log_partition": 0, "log_offset": offset,
                     "record_ts": pd.Timestamp(base + dt.timedelta(seconds=second)),
                     "record_key": b"k", "payload": payload.encode(), "part": rng.randrange(4)})
    frame = pd.DataFrame(rows).astype({"log_partition": "int32"})
    landing, root = os.path.join(scratch, "slot_log.parquet"), os.path.join(scratch, "churn")
    _write_files(frame, landing, range(4))
    job = run_churn_stream(spark, table_stream(spark, landing, max_files_per_trigger=1), root, locate=True)
    assert spark.read.parquet(os.path.join(root, "out_of_order")).count() > 0
    events = churn.slot_transitions(spark, scratch)
    columns = ["slot_id", "board_id", "date", "type", "log_offset"]
    assert not diff(spark_rows(job.events().select(*columns)), spark_rows(events.select(*columns)))
    assert not diff(spark_rows(job.locations.latest()), spark_rows(board_locations(events)))
    inserted = {}
    for r in events.orderBy("record_ts").collect():
        if r.type != "REMOVE":
            inserted.setdefault(r.board_id, []).append(r.date)
    assert {(r.board_id, r.date) for r in job.move_alerts().collect()} == {
        (board, dates[4]) for board, dates in inserted.items() if len(dates) > 4}


def _as_folders(spark, data_dir, target, files=3):
    """The log tables again, each as a folder of several part files in offset order."""
    for table in ("slot_log", "line_log", "count_log"):
        frame = read_log(spark, data_dir, table).toPandas()
        frame["part"] = (frame["log_offset"].rank(pct=True) * files).clip(upper=files - 0.001).astype(int)
        _write_files(frame, os.path.join(target, f"{table}.parquet"), range(files))
    return target


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    from eventide.plans import streams
    folders = _as_folders(spark, sf001, os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "words")
    expected = spark_rows(wordcount.windowed_word_count_table(spark, sf001))
    assert not diff(spark_rows(streams.windowed_word_count_stream(spark, folders, root)), expected)
    # Nothing new: a second run changes nothing.
    assert not diff(spark_rows(streams.windowed_word_count_stream(spark, folders, root)), expected)
    alerts = streams.word_count_alerts_stream(spark, folders)
    assert not diff(spark_rows(alerts), spark_rows(counts.word_count_alerts_table(spark, sf001)))
    assert streams.log_stream_copy(spark, folders).count() == sum(
        distinct_records(read_log(spark, sf001, t)).count() for t in ("slot_log", "line_log", "count_log"))


def test_versions_stay_apart():
    from eventide.streaming.common import version_path
    numbers = [0, 0.5, 1, 99_999.5, 100_000, 1_000_001, 1_000_002]
    paths = [version_path("t", v) for v in numbers]
    assert len(set(paths)) == len(paths) and sorted(paths) == paths


def test_published_counts_can_be_read_by_the_alert_job(spark, sf001, scratch):
    run = os.path.join(scratch, "run")
    wordcount.windowed_word_count(spark, sf001, run)
    os.rename(os.path.join(run, "count_log"), os.path.join(scratch, "count_log.parquet"))
    read_back = counts.word_count_alerts_table(spark, scratch).select("word", "count", "message")
    direct = wordcount.text_to_alerts_table(spark, sf001).select("word", "count", "message")
    assert not diff(spark_rows(read_back), spark_rows(direct))


def test_word_count_reports_records_behind_the_processed_offset(spark, scratch):
    import datetime as dt
    import pandas as pd
    # Made-up lines; the second file holds an unread record behind the first one's, and a copy.
    frame = pd.DataFrame([
        {"topic": "wc-input", "log_partition": 0, "log_offset": offset, "part": part, "record_key": b"k",
         "record_ts": pd.Timestamp(dt.datetime(2026, 3, 2, 0, 0, offset % 60)), "payload": b"word"}
        for part, offset in [(0, 0), (0, 40_000), (1, 7), (1, 40_000), (1, 40_001), (2, 7), (2, 0)]
    ]).astype({"log_partition": "int32"})
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "words")
    _write_files(frame, landing, range(3))
    job = run_word_count_stream(spark, table_stream(spark, landing, max_files_per_trigger=1), root, mode="running")
    assert [r.log_offset for r in spark.read.parquet(os.path.join(root, "out_of_order")).collect()] == [7]
    assert job.running_counts().agg(F.sum("count")).first()[0] == 3


def _lines_of(texts, part=0, start=0):
    """Made-up lines, one a second, as records of one partition."""
    import datetime as dt
    import pandas as pd
    return pd.DataFrame([
        {"topic": "wc-input", "log_partition": 0, "log_offset": start + i, "part": part, "record_key": b"k",
         "record_ts": pd.Timestamp(dt.datetime(2026, 3, 2) + dt.timedelta(seconds=start + i)), "payload": text}
        for i, text in enumerate(texts)]).astype({"log_partition": "int32"})


def test_a_stop_during_the_last_flush_loses_nothing(spark, scratch, monkeypatch):
    """Stopped before or after any of its writes, the flush is done again from the state before it."""
    import shutil
    import pytest
    from pyspark.sql import DataFrameWriter
    from eventide.streaming.wordcount import WordCountStream
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "words")
    _write_files(_lines_of([b"a b", b"a"] * 6 + [None, b" "]), landing, [0])
    run_word_count_stream(spark, table_stream(spark, landing), root, alert_limit=5, flush=False,
                          partitions=spark.createDataFrame([("wc-input", 0), ("wc-input", 1)], "topic string, log_partition int"))
    write = DataFrameWriter.parquet
    results, stops = set(), 0
    for stop in range(100):
        copy = os.path.join(scratch, f"copy-{stop}")
        shutil.copytree(root, copy)
        job, left = WordCountStream(spark, copy, alert_limit=5), [stop]

        def interrupted(self, path, *args, **kwargs):
            if left[0] == 0:
                raise KeyboardInterrupt
            write(self, path, *args, **kwargs)
            left[0] -= 2
            if left[0] < 0:
                raise KeyboardInterrupt

        monkeypatch.setattr(DataFrameWriter, "parquet", interrupted)
        try:
            job.flush()
            through = True
        except KeyboardInterrupt:
            through = False
            stops += 1
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        job = WordCountStream(spark, copy, alert_limit=5)
        job.flush()
        job.flush()
        log = spark.read.parquet(os.path.join(copy, "count_log")).select("record_key").collect()
        results.add((tuple(sorted((r.word, r["count"]) for r in job.final_counts().collect())),
                     tuple(sorted(r.word for r in job.alerts().collect())), tuple(sorted(bytes(r[0]) for r in log))))
        if through:
            break
    assert stops >= 12
    assert results == {((("a", 10), ("b", 5)), ("a", "b"), (b"a", b"b"))}
    with pytest.raises(Exception, match="declared complete"):
        job.process(spark.createDataFrame([("wc-input", 0, 99, None, None, b"x")],
                                          "topic string, log_partition int, log_offset long, record_ts timestamp,"
                                          "record_key binary, payload binary"), 1)


def test_word_count_goes_on_with_new_files_until_complete(spark, sf001, scratch):
    from eventide.plans import streams
    pdf, copies = _split_by_offset(spark, sf001, "line_log", pieces=2)
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "words")
    landing = os.path.join(tables, "line_log.parquet")
    _write_files(pdf, landing, [0])
    streams.word_count_metrics_stream(spark, tables, root, complete=False)
    import pandas as pd
    _write_files(pd.concat([pdf, copies]), landing, [0, 1, 2])
    metrics = streams.word_count_metrics_stream(spark, tables, root)
    # The sums over all micro-batches equal the batch job's report over the same rows.
    report = wordcount.word_count_run_metrics(spark, tables).first().asDict()
    rows = [r.asDict() for r in metrics.collect()]
    assert len(rows) == len({r["batch"] for r in rows}) >= 3
    for name in rows[0].keys() - {"batch"}:
        assert sum(r[name] for r in rows) == report[name], name
    counts = streams.windowed_word_count_stream(spark, tables, root)
    assert not diff(spark_rows(counts), spark_rows(wordcount.windowed_word_count_table(spark, tables)))


def test_a_late_micro_batch_opens_few_folders(spark, scratch):
    """However many came before it, and with the same rows as all single outputs."""
    from eventide.streaming.common import batch_output, merge_outputs, output_paths, read_outputs
    schema = spark.range(1).schema
    opened = []
    for version in range(123):
        spark.range(version, version + 1).coalesce(1).write.parquet(batch_output(scratch, "t", version))
        merge_outputs(spark, scratch, "t", schema, version)
        opened.append(len(output_paths(spark, f"{scratch}/t")))
    assert max(opened[:20]) <= 10 and max(opened) <= 19 and opened[-1] == 1 + 2 + 3
    for before in (7, 10, 11.5, 99.5, 100, 123):
        rows = read_outputs(spark, scratch, "t", schema, before).collect()
        assert sorted(r.id for r in rows) == [v for v in range(123) if v < before]

