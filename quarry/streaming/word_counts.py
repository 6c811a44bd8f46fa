"""Running word counts over lines that keep arriving, and scheduled incremental merges.

Streaming jobs read a folder of line files (parquet, with the ``corpus_lines``
columns) as a Structured Streaming source; files are taken oldest first, so lines
are processed in arrival order.  The counts are a stateful aggregation in update
mode: the state store holds the running count of every key, and each micro-batch
emits the keys it changed.  ``foreachBatch`` writes those rows to
``<output>/updates/batch_id=<n>`` with overwrite, so a micro-batch replayed after a
failure rewrites its own folder instead of adding to it.  The current table is the
latest update of every key (:func:`latest_rows`).  Progress (offsets and state)
lives in the checkpoint folder, so a restarted job resumes where it stopped and
counts every line once.

State lives in RocksDB by default (see :func:`_run`).  No watermark is set by
default, so a line is counted however late it arrives; the price is that window
state is never dropped.  Passing ``watermark`` bounds the state and drops lines
later than it.  :func:`compact_updates` snapshots the current table so that reads
skip the older update batches.

The incremental job is a batch job run on a schedule: each run counts the lines
that arrived after the previous run's cutoff and up to its own, adds those counts
to the stored table and records its cutoff.  Versions of the table are written to
``<table>/version=<n>``; a version exists for readers only once its entry is in
``<table>/_runs``, so a crashed run leaves nothing visible and a rerun of a
recorded cutoff changes nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators import text as ops
from quarry.session import scratch_path

LINE_SCHEMA = ("line_id BIGINT, file_path STRING, line_no BIGINT, line STRING, "
               "written_at TIMESTAMP, arrived_at TIMESTAMP")


def read_line_stream(spark: SparkSession, input_path: str, schema: str = LINE_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The line files under ``input_path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(input_path)


def _update_sink(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/updates/batch_id={int(batch_id)}")

    return write


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TRACK_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _run(counts: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool, name: str,
         state_store: str | None = ROCKSDB_STATE_STORE):
    """Start the query with ``state_store`` as its state store provider.

    The running counts of every word (and window) are state; RocksDB keeps it off
    the JVM heap and spills to local disk, backed up to the checkpoint.  The
    provider is recorded in the checkpoint at the first batch and a restarted
    query keeps the recorded one; the session's own settings are restored here.
    The store does not keep count of its rows, as that looks up every key once more
    when it is written.
    """
    spark = counts.sparkSession
    writer = (counts.writeStream.queryName(name).outputMode("update")
              .foreachBatch(_update_sink(output_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = {TRACK_ROWS_KEY: "false", **({STATE_STORE_KEY: state_store} if state_store else {})}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


def _latest_snapshot(spark: SparkSession, output_dir: str) -> int | None:
    try:
        row = spark.read.parquet(f"{output_dir}/snapshots").agg(F.max("upto").alias("m")).first()
    except AnalysisException:
        return None
    return None if row is None or row["m"] is None else int(row["m"])


def latest_rows(spark: SparkSession, output_dir: str, keys: Sequence[str], value: str = "freq") -> DataFrame:
    """The current table of a streaming count: each key's value from its latest update.

    Reads the newest snapshot written by :func:`compact_updates`, if any, and only
    the update batches after it (the ``batch_id`` folders before it are pruned), so
    the cost follows the table and the recent batches, not the whole update history.
    """
    updates = spark.read.parquet(f"{output_dir}/updates")
    upto = _latest_snapshot(spark, output_dir)
    if upto is not None:
        snapshot = (spark.read.parquet(f"{output_dir}/snapshots").where(F.col("upto") == upto)
                    .select(*keys, value, F.col("upto").cast("int").alias("batch_id")))
        updates = snapshot.unionByName(
            updates.where(F.col("batch_id") > upto).select(*keys, value, F.col("batch_id").cast("int")))
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").cast("bigint").alias(value))


def compact_updates(spark: SparkSession, output_dir: str, keys: Sequence[str], value: str = "freq") -> int:
    """Write the current table as a snapshot at the last batch and return that batch id.

    Later reads start from the snapshot.  Run it now and then beside a long-running
    stream; a snapshot covers only batches already written, so it never misses one.
    """
    updates = spark.read.parquet(f"{output_dir}/updates")
    last = updates.agg(F.max("batch_id").alias("m")).first()["m"]
    if last is None:
        return -1
    if _latest_snapshot(spark, output_dir) == int(last):
        return int(last)
    latest_rows(spark, output_dir, keys, value).write.mode("overwrite").parquet(
        f"{output_dir}/snapshots/upto={int(last)}")
    return int(last)


def streaming_word_count(lines: DataFrame) -> DataFrame:
    """Running ``(word, freq)`` over a stream of lines."""
    return ops.word_count(lines.select("line"))


def windowed_word_count(lines: DataFrame, window: str = "1 hour", time_col: str = "written_at",
                        watermark: str | None = None) -> DataFrame:
    """Running ``(window_start, word, freq)`` over tumbling windows of ``time_col``."""
    if watermark:
        lines = lines.withWatermark(time_col, watermark)
    words = ops.tokens(lines, "line", [time_col])
    return (words.groupBy(F.window(time_col, window).start.alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("freq")))


def run_streaming_word_count(spark: SparkSession, input_path: str, output_dir: str,
                             checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> DataFrame:
    """Count the words of the lines under ``input_path`` as they arrive.

    With ``available_now`` the job processes what has arrived, stops, and returns
    the current table; run it again later to take in new files.  Otherwise it keeps
    running with a one-minute trigger and the running query is returned.
    """
    ckpt = checkpoint_dir or f"{output_dir}/_checkpoint"
    lines = read_line_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    query = _run(streaming_word_count(lines), output_dir, ckpt, available_now, "streaming_word_count")
    return latest_rows(spark, output_dir, ["word"]) if available_now else query


def run_windowed_word_count(spark: SparkSession, input_path: str, output_dir: str,
                            checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
                            window: str = "1 hour", watermark: str | None = None,
                            available_now: bool = True) -> DataFrame:
    """Hourly (by writing time) word counts of the lines under ``input_path``."""
    ckpt = checkpoint_dir or f"{output_dir}/_checkpoint"
    lines = read_line_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    counts = windowed_word_count(lines, window=window, watermark=watermark)
    query = _run(counts, output_dir, ckpt, available_now, "windowed_word_count")
    return latest_rows(spark, output_dir, ["window_start", "word"]) if available_now else query


def _runs(spark: SparkSession, table_dir: str) -> list:
    try:
        return spark.read.parquet(f"{table_dir}/_runs").orderBy("version").collect()
    except AnalysisException:
        return []


def stored_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest recorded version of an incrementally maintained word-count table."""
    runs = _runs(spark, table_dir)
    if not runs:
        return spark.createDataFrame([], "word STRING, freq BIGINT")
    return spark.read.parquet(f"{table_dir}/version={runs[-1]['version']}")


def run_incremental_word_count(spark: SparkSession, lines: DataFrame, table_dir: str,
                               cutoff: datetime.datetime, arrived: str = "arrived_at") -> DataFrame:
    """Add the counts of lines with ``previous cutoff < arrived <= cutoff`` to the table.

    A cutoff not after the last recorded one is a rerun and changes nothing.
    Returns the table as it stands after the run.
    """
    runs = _runs(spark, table_dir)
    last = runs[-1] if runs else None
    if last is not None and cutoff <= last["cutoff"]:
        return stored_word_counts(spark, table_dir)
    window = F.col(arrived) <= F.lit(cutoff)
    if last is not None:
        window = window & (F.col(arrived) > F.lit(last["cutoff"]))
    delta = ops.word_count(lines.where(window).select("line"))
    merged = (stored_word_counts(spark, table_dir).unionByName(delta)
              .groupBy("word").agg(F.sum("freq").cast("bigint").alias("freq")))
    version = (last["version"] + 1) if last is not None else 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    record = spark.createDataFrame([(version, cutoff)], "version INT, cutoff TIMESTAMP")
    record.write.mode("overwrite").parquet(f"{table_dir}/_runs/run={version}")
    return spark.read.parquet(f"{table_dir}/version={version}")


def arrival_cutoffs(lines: DataFrame, n_runs: int, arrived: str = "arrived_at") -> list[datetime.datetime]:
    """``n_runs`` increasing cutoffs that split the arrivals into about equal runs; the
    last is the latest arrival, so the runs cover the whole span."""
    micros = lines.select(F.unix_micros(F.col(arrived)).cast("double").alias("t"))
    probs = [i / n_runs for i in range(1, n_runs)]
    inner = micros.approxQuantile("t", probs, 0.001) if probs else []
    latest = lines.agg(F.max(arrived).alias("m")).first()["m"]
    if latest is None:
        return []
    # Python-side timestamps follow PySpark's convention: naive local datetimes.
    cuts = [datetime.datetime.fromtimestamp(int(q) // 1_000_000)
            + datetime.timedelta(microseconds=int(q) % 1_000_000) for q in inner]
    cuts.append(latest)
    return sorted(set(cuts))


def incremental_word_count(lines: DataFrame, n_runs: int = 4, table_dir: str | None = None) -> DataFrame:
    """Maintain a word-count table over ``n_runs`` scheduled runs covering all arrivals."""
    spark = lines.sparkSession
    table = table_dir or scratch_path(spark, "incremental_word_count")
    result = stored_word_counts(spark, table)
    for cutoff in arrival_cutoffs(lines, n_runs):
        result = run_incremental_word_count(spark, lines, table, cutoff)
    return result


# Reference SQL (DuckDB) over a view ``corpus_lines``: the tables the jobs converge to
# once every line has arrived.
_WORDS = r"""SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines"""
STREAMING_WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS freq FROM ({_WORDS}) GROUP BY word"
WINDOWED_WORD_COUNT_SQL = f"""SELECT date_trunc('hour', written_at) AS window_start, word, COUNT(*) AS freq
FROM ({_WORDS}) GROUP BY 1, 2"""
INCREMENTAL_WORD_COUNT_SQL = STREAMING_WORD_COUNT_SQL
