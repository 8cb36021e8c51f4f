"""Stream jobs: per-interval counts restart each interval, running totals and
ingestion survive a stop and a restart, and redelivered rows land once.

The message and log inputs are split into several files so the streams see
several micro-batches, and the second half arrives only after a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millrace.sources.messages import MESSAGE_SCHEMA
from millrace.streaming.hourly import hourly_traffic, published_hours
from millrace.streaming.ingest import ingest_unique
from millrace.streaming.running import running_totals
from millrace.streaming.sinks import run_to_end
from millrace.sources.messages import payload_words
from millrace.functions.text import utf8_text
from millrace.plans import stream_jobs, text_jobs
from tests.conftest import tables


def _write_part(df, folder, name, i):
    # One Parquet file named like the table, in its own sub-folder per part.
    out = os.path.join(folder, f"part{i}")
    df.coalesce(1).write.mode("overwrite").parquet(out)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.rename(os.path.join(out, f), os.path.join(folder, f"{name}.parquet.{i}"))


def _stream_of(spark, folder, schema, name):
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet.*")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_interval_counts_reset_per_interval(spark, scratch_dir):
    # Made-up lines: interval 0 has "a b a", interval 1 has "b c".
    import datetime as dt
    rows = [(1, "chat", 0, 0, None, b"a b a", dt.datetime(2014, 3, 1, 0, 0, 0, 100), dt.datetime(2014, 3, 1, 0, 0, 0, 200)),
            (2, "chat", 0, 1, None, b"b c", dt.datetime(2014, 3, 1, 0, 0, 1, 100), dt.datetime(2014, 3, 1, 0, 0, 1, 200))]
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    for i, r in enumerate(rows):
        _write_part(spark.createDataFrame([r], MESSAGE_SCHEMA), src, "messages", i)
    stream = _stream_of(spark, src, MESSAGE_SCHEMA, "messages")
    out = stream_jobs.word_counts_per_interval(spark, stream, 1, os.path.join(scratch_dir, "job"))
    got = {(r["batch_start"].second, r["word"]): r["n"] for r in out.collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "c"): 1}


def test_running_word_count_resumes_after_restart(spark, scratch_dir):
    src_all = spark.read.parquet(os.path.join(tables("sf0.01"), "messages.parquet"))
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    first, second = src_all.randomSplit([0.5, 0.5], seed=3)
    _write_part(first, src, "messages", 0)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")

    def run():
        words = payload_words(_stream_of(spark, src, MESSAGE_SCHEMA, "messages"))
        return running_totals(spark, words, [("word", "string")], [("n", F.count("*"), "bigint")], sink, ck)

    partial = {r["word"]: r["n"] for r in run().collect()}
    expected_first = {r["word"]: r["n"] for r in payload_words(first).groupBy("word").count().withColumnRenamed("count", "n").collect()}
    assert partial == expected_first
    _write_part(second, src, "messages", 1)
    total = {r["word"]: r["n"] for r in run().collect()}
    expected = {r["word"]: r["n"] for r in stream_jobs.topic_word_totals(spark, tables("sf0.01")).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert total == expected


def test_message_ingest_exactly_once_across_restarts(spark, scratch_dir):
    src_all = spark.read.parquet(os.path.join(tables("sf0.01"), "messages.parquet"))
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    a, b = src_all.randomSplit([0.5, 0.5], seed=5)
    _write_part(a, src, "messages", 0)
    _write_part(a.limit(50), src, "messages", 1)  # redelivered copies
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    keys = ["topic", "part_no", "msg_offset"]

    def run():
        s = _stream_of(spark, src, MESSAGE_SCHEMA, "messages").select(
            *keys, "msg_id", utf8_text("payload").alias("text"))
        return ingest_unique(spark, s, keys, table, ck)

    run()
    _write_part(b, src, "messages", 2)
    _write_part(src_all.limit(100), src, "messages", 3)  # more copies after the restart
    out = run()
    assert out.count() == src_all.select(*keys).distinct().count()
    assert out.select(*keys).distinct().count() == out.count()


def test_stream_preview_keeps_at_most_ten_per_interval(spark):
    out = stream_jobs.stream_preview(spark, tables("sf0.01"))
    per = out.groupBy("batch_start").count()
    src = spark.read.parquet(os.path.join(tables("sf0.01"), "messages.parquet"))
    sizes = src.groupBy(F.timestamp_seconds(F.floor(F.unix_micros("arrived_at") / 1_000_000)).alias("batch_start")).count()
    joined = sizes.join(per.withColumnRenamed("count", "kept"), "batch_start", "left").collect()
    assert all((r["kept"] or 0) == min(10, r["count"]) for r in joined)


def test_word_count_text_output_lines(spark):
    lines = {r["line"] for r in text_jobs.word_count_text_output(spark, tables("sf0.001")).collect()}
    counts = {f"({r['word']},{r['n']})" for r in text_jobs.word_count(spark, tables("sf0.001")).collect()}
    assert lines == counts


def test_replay_takes_one_hour_file_per_batch_in_order(spark, scratch_dir):
    # Made-up messages over five hours, given out of order, with a null payload
    # and a redelivered copy.
    import datetime as dt
    base = dt.datetime(2014, 3, 1, 10, 15)
    rows = []
    for i, h in enumerate([3, 0, 4, 1, 1, 0, 2]):
        payload = None if i == 2 else ("x" * (i + 1)).encode()
        rows.append((i, "chat", 0, i, None, payload, base, base + dt.timedelta(hours=h, minutes=i)))
    rows.append(rows[0])
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    out = sorted(stream_jobs.replay_hours(spark, msgs, scratch_dir).collect(), key=lambda r: r["batch"])
    assert [r["batch"] for r in out] == [1, 2, 3, 4, 5]
    assert [r["hour_start"].hour for r in out] == [10, 11, 12, 13, 14]
    assert [r["n"] for r in out] == [2, 2, 1, 2, 1]
    assert [r["bytes"] for r in out] == [2 + 6, 4 + 5, 7, 1 + 1, 0]


def test_counts_restart_with_every_micro_batch_of_a_line_stream(spark, scratch_dir):
    # Made-up text files, one per micro-batch: "a b a", then "b c".
    from millrace.functions.text import space_tokens
    from millrace.streaming.batches import micro_batch_counts
    src = os.path.join(scratch_dir, "lines")
    os.makedirs(src)
    for i, text in enumerate(["a b a", "b c"]):
        path = os.path.join(src, f"part{i}.txt")
        with open(path, "w") as fh:
            fh.write(text + "\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(src)
    out = micro_batch_counts(
        spark, stream, [("word", "string")], os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck"),
        explode=lambda df: df.select(F.explode(space_tokens("value")).alias("word")),
    )
    got = {(r["batch_id"], r["word"]): r["n"] for r in out.collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "c"): 1}


def test_running_totals_update_mode_matches_complete(spark, scratch_dir):
    src_all = spark.read.parquet(os.path.join(tables("odd"), "messages.parquet"))
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    first, second = src_all.randomSplit([0.5, 0.5], seed=9)
    _write_part(first, src, "messages", 0)

    def run(mode):
        words = payload_words(_stream_of(spark, src, MESSAGE_SCHEMA, "messages"))
        return running_totals(spark, words, [("word", "string")], [("n", F.count("*"), "bigint")],
                              os.path.join(scratch_dir, f"sink_{mode}"), os.path.join(scratch_dir, f"ck_{mode}"),
                              output_mode=mode)

    run("update")
    run("complete")
    _write_part(second, src, "messages", 1)
    update = sorted(tuple(r) for r in run("update").collect())
    complete = sorted(tuple(r) for r in run("complete").collect())
    assert update == complete and len(update) > 0


def test_ingest_with_watermark_keeps_each_message_once(spark, scratch_dir):
    src_all = spark.read.parquet(os.path.join(tables("sf0.01"), "messages.parquet"))
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    _write_part(src_all, src, "messages", 0)
    _write_part(src_all.limit(200), src, "messages", 1)  # redelivered copies, same event times
    keys = ["topic", "part_no", "msg_offset"]
    stream = _stream_of(spark, src, MESSAGE_SCHEMA, "messages").select(*keys, "arrived_at")
    out = ingest_unique(spark, stream, keys, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck"),
                        event_time="arrived_at", watermark="1 hour")
    assert out.count() == out.select(*keys).distinct().count() == src_all.select(*keys).distinct().count()


def _log_line(client, time, size):
    return f'{client} - - [{time} +0000] "GET / HTTP/1.1" 200 {size} "-" "made-up"'


def test_hourly_traffic_counts_first_copies_across_restarts(spark, scratch_dir):
    # Made-up log lines, one of them without a match and one with an impossible date.
    first = [(1, _log_line("10.0.0.1", "01/Mar/2014:10:05:00", 5)), (2, _log_line("10.0.0.2", "01/Mar/2014:10:59:59", "-")),
             (3, "no log line"), (4, _log_line("10.0.0.1", "31/Feb/2014:10:00:00", 7)), (5, None), (None, _log_line("10.0.0.3", "01/Mar/2014:11:00:00", 1))]
    # Ids that came before count no more, whatever their lines are now.
    second = [first[0], (3, _log_line("10.0.0.9", "01/Mar/2014:10:00:00", 9)), (None, _log_line("10.0.0.4", "01/Mar/2014:11:30:00", 1)),
              (6, _log_line("10.0.0.1", "01/Mar/2014:10:30:00", 20)), (7, _log_line("10.0.0.1", "02/Mar/2014:00:00:00", 2))]
    src, job = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "job")
    os.makedirs(src)
    seen = []
    for i, rows in enumerate((first, second)):
        _write_part(spark.createDataFrame(rows, "entry_id long, line string").selectExpr("entry_id", "current_timestamp() as received_at", "'web' as server", "line"), src, "weblog", i)
        run_to_end(hourly_traffic(_stream_of(spark, src, stream_jobs.WEBLOG_SCHEMA, "weblog"), job), f"{job}/checkpoint")
        seen.append(sorted((r.hour_start.day, r.hour_start.hour, r.n, r.bytes, r.clients) for r in published_hours(spark, job).collect()))
    assert seen == [[(1, 10, 2, 5, 2), (1, 11, 1, 1, 1)], [(1, 10, 3, 25, 2), (1, 11, 1, 1, 1), (2, 0, 1, 2, 1)]]


def test_hourly_traffic_shuffles_parsed_fields_only(spark, scratch_dir, capsys):
    lines = _stream_of(spark, scratch_dir, stream_jobs.WEBLOG_SCHEMA, "weblog")
    _write_part(spark.createDataFrame([(1, None, "web", _log_line("10.0.0.1", "01/Mar/2014:10:05:00", 5))], stream_jobs.WEBLOG_SCHEMA), scratch_dir, "weblog", 0)
    query = hourly_traffic(lines, f"{scratch_dir}/job").option("checkpointLocation", f"{scratch_dir}/job/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    parsing = plan[plan.index("Exchange"):]
    assert "StreamingDeduplicate" in plan
    # Each line is parsed once, below the shuffle.
    assert parsing.count("regexp_replace(") == 1 == plan.count("regexp_replace(")
