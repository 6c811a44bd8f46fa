"""Streaming and incremental word counts: results equal the batch count, and stops,
restarts and reruns count every line once."""

import datetime

from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.plans import text
from quarry.session import scratch_path
from quarry.streaming import word_counts as wc

from oracle import assert_same

T0 = datetime.datetime(2024, 3, 1, 10, 30)


def _lines(spark, rows):
    data = [(i, "f.txt", i, line, T0 + datetime.timedelta(minutes=w), T0 + datetime.timedelta(minutes=a))
            for i, (line, w, a) in enumerate(rows)]
    return spark.createDataFrame(data, wc.LINE_SCHEMA)


# Made-up lines: (text, minutes written after T0, minutes arrived after T0).
FIRST = [("a b a", 0, 1), ("b  c\t", 20, 21), (None, 40, 41), ("", 50, 52)]
SECOND = [("a late", 10, 3000), ("c\fd", 70, 75), ("   ", 80, 80)]


def _counts(df):
    return {r["word"]: r["freq"] for r in df.collect()}


def test_stream_restarts_without_double_counting(spark):
    base = scratch_path(spark, "stream-restart")
    _lines(spark, FIRST).coalesce(1).write.parquet(f"{base}/in/part-1")
    got = wc.run_streaming_word_count(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1)
    assert _counts(got) == {"a": 2, "b": 2, "c": 1}
    _lines(spark, SECOND).coalesce(1).write.parquet(f"{base}/in/part-2")
    got = wc.run_streaming_word_count(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1)
    again = wc.run_streaming_word_count(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1)
    everything = _lines(spark, FIRST + SECOND)
    assert _counts(got) == _counts(again) == _counts(ops.word_count(everything))


def test_windows_count_late_lines(spark):
    base = scratch_path(spark, "stream-windows")
    _lines(spark, FIRST).coalesce(1).write.parquet(f"{base}/in/part-1")
    _lines(spark, SECOND).coalesce(1).write.parquet(f"{base}/in/part-2")
    got = wc.run_windowed_word_count(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1)
    rows = {(r["window_start"], r["word"]): r["freq"] for r in got.collect()}
    ten, eleven = datetime.datetime(2024, 3, 1, 10), datetime.datetime(2024, 3, 1, 11)
    assert rows == {(ten, "a"): 3, (ten, "b"): 2, (ten, "c"): 1, (ten, "late"): 1,
                    (eleven, "c"): 1, (eleven, "d"): 1}


def test_incremental_runs_merge_and_reruns_change_nothing(spark):
    lines = _lines(spark, FIRST + SECOND)
    table = scratch_path(spark, "incremental")
    wc.run_incremental_word_count(spark, lines, table, T0 + datetime.timedelta(minutes=30))
    mid = _counts(wc.run_incremental_word_count(spark, lines, table, T0 + datetime.timedelta(minutes=60)))
    assert mid == {"a": 2, "b": 2, "c": 1}
    rerun = _counts(wc.run_incremental_word_count(spark, lines, table, T0 + datetime.timedelta(minutes=60)))
    assert rerun == mid
    final = wc.run_incremental_word_count(spark, lines, table, T0 + datetime.timedelta(days=3))
    assert _counts(final) == _counts(ops.word_count(lines))
    assert _counts(wc.stored_word_counts(spark, table)) == _counts(final)


def test_incremental_over_the_table_equals_batch(spark, sf001):
    assert_same(text.incremental_word_count(spark, sf001, n_runs=3), sf001, wc.INCREMENTAL_WORD_COUNT_SQL)


def test_split_into_runs_does_not_change_result(spark, data_dir):
    folder = f"{data_dir}/odd"
    one = _counts(text.incremental_word_count(spark, folder, n_runs=1))
    five = _counts(text.incremental_word_count(spark, folder, n_runs=5))
    assert one == five


def test_incremental_rerun_after_a_crash_before_the_record(spark):
    lines = _lines(spark, FIRST + SECOND)
    table = scratch_path(spark, "incremental-crash")
    first_cut = T0 + datetime.timedelta(minutes=30)
    wc.run_incremental_word_count(spark, lines, table, first_cut)
    # A made-up leftover of a crashed second run: its version folder exists with
    # wrong counts, but its cutoff was never recorded.
    spark.createDataFrame([("a", 99)], "word STRING, freq BIGINT").write.parquet(f"{table}/version=2")
    assert _counts(wc.stored_word_counts(spark, table)) == {"a": 2, "b": 2, "c": 1}
    final = wc.run_incremental_word_count(spark, lines, table, T0 + datetime.timedelta(days=3))
    assert _counts(final) == _counts(ops.word_count(lines))


def test_snapshots_keep_the_current_table(spark):
    base = scratch_path(spark, "stream-snapshots")
    _lines(spark, FIRST).coalesce(1).write.parquet(f"{base}/in/part-1")
    wc.run_streaming_word_count(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1)
    upto = wc.compact_updates(spark, f"{base}/out", ["word"])
    assert wc.compact_updates(spark, f"{base}/out", ["word"]) == upto
    _lines(spark, SECOND).coalesce(1).write.parquet(f"{base}/in/part-2")
    got = wc.run_streaming_word_count(spark, f"{base}/in/*", f"{base}/out", max_files_per_trigger=1)
    assert _counts(got) == _counts(ops.word_count(_lines(spark, FIRST + SECOND)))
    wc.compact_updates(spark, f"{base}/out", ["word"])
    assert _counts(wc.latest_rows(spark, f"{base}/out", ["word"])) == _counts(got)


def test_state_is_written_without_counting_its_rows(spark):
    base = scratch_path(spark, "stream-state")
    _lines(spark, FIRST).coalesce(1).write.parquet(f"{base}/in/part-1")
    before = spark.conf.get(wc.TRACK_ROWS_KEY, None)
    counts = wc.windowed_word_count(wc.read_line_stream(spark, f"{base}/in/*"))
    query = wc._run(counts, f"{base}/out", f"{base}/checkpoint", True, "state_rows")
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] == 3 and state["numRowsTotal"] <= 0
    assert spark.conf.get(wc.TRACK_ROWS_KEY, None) == before
