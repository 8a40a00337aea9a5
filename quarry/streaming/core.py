"""Structured Streaming building blocks: file sources, keyed state, idempotent sinks.

Every query here is checkpointed: a restart from the same checkpoint neither
skips nor repeats input. Sinks that must receive updates (not only appends)
go through ``foreachBatch`` and overwrite the folder of their batch id, so a
batch replayed after a failure replaces its own output instead of adding to
it. ``run_available`` drains what has landed and stops, which is how a
scheduled job consumes an arrival folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import checkpoint_root


# ---------------------------------------------------------------------------
# Sources


def stream_files(spark: SparkSession, fmt: str, path: str, schema: StructType,
                 files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Files arriving in ``path``, oldest modification time first, under a fixed schema."""
    r = spark.readStream.format(fmt).schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(path)


def stream_json(spark: SparkSession, path: str, sample: str, files_per_trigger: int | None = 1,
                options: dict | None = None) -> DataFrame:
    """Arriving JSON files whose schema is taken from one sample file and then fixed."""
    schema = spark.read.json(sample).schema
    return stream_files(spark, "json", path, schema, files_per_trigger, options)


def stream_text(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of arriving text files with the name and path of the file each came from."""
    r = spark.readStream.format("text")
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.load(path).select("value", F.col("_metadata.file_name").alias("file_name"),
                               F.col("_metadata.file_path").alias("file_path"))


# ---------------------------------------------------------------------------
# Running and per-batch state


def running_sum(stream: DataFrame, key: str, col: str, name: str = "total") -> DataFrame:
    """Total of ``col`` per key since the stream began; state never expires, late rows count."""
    return stream.groupBy(key).agg(F.sum(col).alias(name))


def _start(writer, spark: SparkSession, state_partitions: int | None):
    """Start a query; ``state_partitions`` sets how many partitions its state has.

    A stateful query fixes its state partitioning when it first starts (the
    count is kept in its checkpoint), taken from ``spark.sql.shuffle.partitions``
    at that moment; AQE does not resize it later.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_available(df: DataFrame, checkpoint: str, mode: str = "append",
                  batch_fn: Callable[[DataFrame, int], None] | None = None,
                  fmt: str | None = None, path: str | None = None, options: dict | None = None,
                  state_partitions: int | None = None) -> None:
    """Process everything that has arrived, then stop (``availableNow``).

    Either ``batch_fn`` receives each micro-batch, or the rows go to a file
    sink ``fmt`` at ``path`` (exactly once through the sink's own log).
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    else:
        w = w.format(fmt).option("path", path)
    _start(w, df.sparkSession, state_partitions).awaitTermination()


def start_stream(df: DataFrame, checkpoint: str, mode: str = "update", processing_time: str = "10 seconds",
                 batch_fn: Callable[[DataFrame, int], None] | None = None, fmt: str = "console",
                 path: str | None = None, name: str | None = None):
    """Start a checkpointed query that runs a micro-batch every ``processing_time``; returns it.

    ``mode`` is ``update`` (changed keys only), ``complete`` (all keys) or
    ``append``. The caller stops it or waits on it.
    """
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
           .trigger(processingTime=processing_time))
    if name:
        w = w.queryName(name)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    else:
        w = w.format(fmt)
        if path:
            w = w.option("path", path)
    return w.start()


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``<path>/batch_id=<n>``, replacing a replayed batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(changes: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The last emitted row of each key from a change log of update-mode batches."""
    others = [c for c in changes.columns if c not in keys and c != order]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return best.select(*keys, "_r.*")


def emit_running_sum(stream: DataFrame, key: str, col: str, changes: str, checkpoint: str,
                     state_partitions: int | None = None) -> None:
    """Keep a running total per key and write the changed keys of every trigger to ``changes``."""
    run_available(running_sum(stream, key, col), checkpoint, "update", batch_writer(changes),
                  state_partitions=state_partitions)


def emit_batch_word_counts(lines: DataFrame, changes: str, checkpoint: str, key: Column,
                           text_col: str = "value", sep: str = " ") -> None:
    """Word counts of each micro-batch on its own (not carried over), written as text lines.

    Each line is ``key<TAB>word<TAB>n`` under ``<changes>/batch_id=<n>``.
    """
    keyed = lines.select(key.alias("batch_key"), text_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select("batch_key", F.explode(F.split(text_col, "\\" + sep if not sep.isalnum() else sep, -1))
                               .alias("word"))
                  .groupBy("batch_key", "word").agg(F.count(F.lit(1)).alias("n")))
        line = F.concat_ws("\t", F.coalesce("batch_key", F.lit("")), "word", F.col("n").cast("string"))
        counts.select(line.alias("value")).write.mode("overwrite").text(f"{changes}/batch_id={batch_id}")

    run_available(keyed, checkpoint, "append", write)


def read_batch_word_counts(spark: SparkSession, changes: str) -> DataFrame:
    """Rows ``(batch_key, word, n)`` back from :func:`emit_batch_word_counts` output."""
    pat = r"^([^\t]*)\t(.*)\t(\d+)$"
    lines = spark.read.text(changes)
    return lines.select(F.regexp_extract("value", pat, 1).alias("batch_key"),
                        F.regexp_extract("value", pat, 2).alias("word"),
                        F.regexp_extract("value", pat, 3).cast("bigint").alias("n"))


# ---------------------------------------------------------------------------
# Record logs

# String fields every telemetry payload must carry.
PAYLOAD_FIELDS = ("idtemp", "data", "type", "timestamp")
# Inclusive valid range of each reading type.
READING_RANGES = {"temperature": (20.0, 25.0), "hydraulic_pressure": (70.0, 80.0), "powerfactor": (0.7, 1.0)}
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
_TEXT = r'[ \t\n\r]*"[^"\\\x00-\x1F]*+"[ \t\n\r]*'
# One JSON object of just as many string fields as a payload needs, none of them with an escape.
_PLAIN = rf"\A[ \t\n\r]*\{{{_TEXT}:{_TEXT}(?:,{_TEXT}:{_TEXT}){{{len(PAYLOAD_FIELDS) - 1}}}\}}[ \t\n\r]*\z"


def decode_payloads(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Parse UTF-8 JSON payloads into typed readings plus a ``valid`` flag.

    Valid means UTF-8 text that is one JSON object and nothing else, with string
    fields idtemp, data, type and timestamp, where data is a decimal number and
    timestamp an existing time, ``yyyy-MM-dd HH:mm:ss`` with an optional fraction.
    No payload raises an error; what isn't valid has null readings.
    """
    text = F.col(data_col).cast("string")
    # Nearly all payloads have only the wanted fields. Reading these by name takes a fraction of the time.
    plain = F.from_json(text, ", ".join(f"`{n}` string" for n in PAYLOAD_FIELDS))
    records = records.withColumn("_q", F.when(F.is_valid_utf8(text) & text.rlike(_PLAIN), plain))
    complete = F.lit(True)
    for n in PAYLOAD_FIELDS:
        complete &= F.col(f"_q.{n}").isNotNull()
    # Text after the object would close one of the two brackets around it, never both.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    parsed = records.withColumn("_plain", complete).withColumn(
        "_v", F.when(~F.col("_plain") & F.is_valid_utf8(text) & in_object.isNotNull(), in_array))

    def field(name: str) -> Column:
        value = F.try_variant_get("_v", f"$[0].{name}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("_v", f"$[0].{name}", "string"))

    alone = F.try_variant_get("_v", "$[1]", "variant").isNull()
    parsed = parsed.withColumn("_p", F.when(F.col("_plain"), F.col("_q")).when(
        alone, F.struct(*[field(n).alias(n) for n in PAYLOAD_FIELDS])))
    reading = F.when(F.col("_p.data").rlike(_NUMBER), F.col("_p.data").try_cast("double"))
    event_ts = F.when(F.col("_p.timestamp").rlike(_STAMP), F.col("_p.timestamp").try_cast("timestamp_ntz"))
    parsed = parsed.withColumn("_r", reading).withColumn("_t", event_ts)
    valid = (F.col("_r").isNotNull() & F.col("_t").isNotNull()
             & F.col("_p.idtemp").isNotNull() & F.col("_p.type").isNotNull())
    in_range = F.lit(False)
    for kind, (lo, hi) in READING_RANGES.items():
        in_range = F.when(F.col("_p.type") == kind, F.col("reading").between(lo, hi)).otherwise(in_range)
    return (parsed.withColumn("valid", valid)
                  .withColumn("reading", F.when(F.col("valid"), F.col("_r")))
                  .withColumn("event_ts", F.when(F.col("valid"), F.col("_t")))
                  .withColumn("idtemp", F.col("_p.idtemp")).withColumn("type", F.col("_p.type"))
                  .withColumn("in_range", F.coalesce(in_range, F.lit(False)))
                  .drop("_q", "_plain", "_v", "_p", "_r", "_t"))


def select_shards(records: DataFrame, shards: list[str] | None = None, start_after: str | None = None,
                  key: str = "sequence_number", shard_col: str = "shard_id") -> DataFrame:
    """Records of the given shards (all by default) after a start sequence number.

    Sequence numbers are decimal text and grow per shard; they compare as
    numbers of equal length, so shorter ones are padded before comparing.
    """
    out = records
    if shards:
        out = out.where(F.col(shard_col).isin(*shards))
    if start_after is not None:
        width = 64
        out = out.where(F.lpad(F.col(key), width, "0") > F.lpad(F.lit(start_after), width, "0"))
    return out


def stored_keys(spark: SparkSession, path: str, key: str, ranges: list[str]) -> DataFrame:
    """``key`` and ``batch_id`` of the records stored under ``path`` in the given key ranges.

    Only the folders of these ranges are opened; a range without a folder has no records."""
    folders = ",".join(["r", *ranges])
    return (spark.read.schema(f"{key} string, key_range string, batch_id long").option("basePath", path)
            .parquet(f"{path}/key_range={{{folders}}}").select(key, "batch_id"))


def decode_record_log(records: DataFrame, good: str, quarantine: str, checkpoint: str,
                      key: str = "sequence_number", arrival: str = "arrival_ts", range_digits: int = 6,
                      on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Decode a record log once per record and split good readings from bad payloads.

    Redelivered records (same ``key``) are dropped however late they come, and a
    late record that is new is kept: each batch is compared with the keys stored
    so far. Both outputs lie in one folder for each ``key_range``, the key without
    its last ``range_digits`` digits, and a batch opens only the folders of its own
    ranges. Good rows go to ``good``; records whose payload does not decode go,
    with their raw bytes, to ``quarantine``. A replayed batch replaces its own
    output. ``on_batch`` gets the good rows of each batch, each record once; it must
    replace what it wrote for the same batch id before.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    prefix = F.expr(f"substring({key}, 1, greatest(length({key}) - {range_digits}, 0))")
    key_range = F.concat(F.lit("r"), F.coalesce(F.regexp_replace(prefix, "[^0-9]", "_"), F.lit("")))
    source = [key, "shard_id", "partition_key", arrival]
    outputs = {good: [*source, "idtemp", "type", "reading", "event_ts", "in_range"], quarantine: [*source, "data"]}
    for path, columns in outputs.items():
        # An empty first folder, so that the first batch has something to read.
        empty = spark.createDataFrame([], decode_payloads(records).select(*columns).schema)
        empty.write.mode("ignore").parquet(f"{path}/key_range=r/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        ranges = [r.key_range for r in batch.select(key_range.alias("key_range")).distinct().collect()]
        # Keys start alike, so sorting them by a digest is quicker. Dealt by both first, the records are
        # sorted once, for dropping copies and for the comparison.
        digest = F.xxhash64(key).alias("_digest")
        batch = batch.select("*", digest).repartition("_digest", key).dropDuplicates(["_digest", key])
        seen = stored_keys(batch.sparkSession, good, key, ranges).unionByName(
            stored_keys(batch.sparkSession, quarantine, key, ranges)).where(F.col("batch_id") != batch_id)
        fresh = decode_payloads(batch.join(seen.select(key, digest), ["_digest", key], "left_anti").drop("_digest"))
        # A cached batch would be decoded again after each write, as it was compared with the folders written to.
        fresh = (fresh.withColumn("data", F.when(~F.col("valid"), F.col("data")))
                 .withColumn("key_range", key_range).withColumn("batch_id", F.lit(batch_id)).checkpoint())
        for path, rows in ((good, fresh.where("valid")), (quarantine, fresh.where("NOT valid"))):
            # Rows of one range come together first: else every task would write a file for each range.
            (rows.select(*outputs[path], "key_range", "batch_id").hint("rebalance", "key_range").write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("key_range", "batch_id").parquet(path))
        if on_batch is not None:
            on_batch(fresh.where("valid").select(*outputs[good]), batch_id)

    run_available(records, checkpoint, "append", write)


def hourly_parts(readings: DataFrame) -> DataFrame:
    """Sums of some readings per hour of measurement and type, which can be added to those of others."""
    return readings.groupBy(F.window("event_ts", "1 hour").start.alias("hour_start"), "type").agg(
        F.count("*").alias("n"), F.sum("reading").alias("total"), F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"), F.count_if(~F.col("in_range")).alias("n_out_of_range"))


def merge_hours(parts: DataFrame) -> DataFrame:
    """One row per hour and type from the parts of any number of batches."""
    return parts.groupBy("hour_start", "type").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_reading"),
        F.min("min_reading").alias("min_reading"), F.max("max_reading").alias("max_reading"),
        F.sum("n_out_of_range").alias("n_out_of_range"))


def summarise_record_log(records: DataFrame, base: str, checkpoint: str) -> DataFrame:
    """Decode what has arrived of a record log and return the hourly summary of all records so far.

    Every batch stores its own hourly sums under ``<base>/hours``, so a record that comes
    late still counts in the hour it was measured, and earlier records aren't read again.
    Readings and quarantined records lie in ``<base>/good`` and ``<base>/quarantine``."""
    write = batch_writer(f"{base}/hours")
    decode_record_log(records, f"{base}/good", f"{base}/quarantine", checkpoint,
                      on_batch=lambda rows, batch_id: write(hourly_parts(rows), batch_id))
    return merge_hours(records.sparkSession.read.parquet(f"{base}/hours"))


def active_slots(readings: DataFrame, seconds: int) -> DataFrame:
    """First and last time of measurement in every slot of ``seconds`` in which a type measured something.

    Times in one slot are never further apart than that, so no silence can hide inside it. The slots of
    several batches can be put together, and their number depends on the time covered, not on the readings."""
    return readings.groupBy("type", F.window("event_ts", f"{seconds} seconds").start.alias("slot")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))


def silences(slots: DataFrame, seconds: int) -> DataFrame:
    """Stretches of more than ``seconds`` between neighbouring times of measurement of a type."""
    merged = slots.groupBy("type", "slot").agg(F.min("first_ts").alias("silent_until"), F.max("last_ts").alias("last_ts"))
    before = F.lag("last_ts").over(Window.partitionBy("type").orderBy("slot"))
    found = merged.select("type", before.alias("silent_from"), "silent_until")
    return found.where(F.col("silent_until") > F.col("silent_from") + F.expr(f"INTERVAL {seconds} SECONDS"))


def watch_silences(records: DataFrame, base: str, checkpoint: str, seconds: int = 60) -> DataFrame:
    """Decode what has arrived of a record log and return when each type of sensor was silent so far.

    The time of measurement decides, so a late record can still split, shorten or remove a silence.
    Every batch stores only its active slots, under ``<base>/slots_<seconds>``; earlier records aren't
    read again, and a batch that is repeated after a stop replaces its own slots."""
    spark, path = records.sparkSession, f"{base}/slots_{seconds}"
    schema = "type string, slot timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    write = batch_writer(path)
    decode_record_log(records, f"{base}/good", f"{base}/quarantine", checkpoint,
                      on_batch=lambda rows, batch_id: write(active_slots(rows, seconds), batch_id))
    return silences(spark.read.schema(schema).parquet(path), seconds)


def telemetry_records(feeds: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Several reading feeds as one keyed stream of JSON records.

    ``feeds`` maps a type to ``(partition_key, stream)``; each stream has
    ``idtemp``, ``reading`` and ``event_ts``. The record's ``data`` is a JSON
    object of strings: idtemp, data (the reading), type and timestamp.
    """
    shaped = None
    for kind, (pkey, stream) in feeds.items():
        rec = stream.select(F.lit(pkey).alias("partition_key"), "idtemp", F.lit(kind).alias("type"),
                            F.to_json(F.struct(F.col("idtemp"), F.col("reading").cast("string").alias("data"),
                                               F.lit(kind).alias("type"),
                                               F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")
                                               .alias("timestamp"))).alias("data"))
        shaped = rec if shaped is None else shaped.unionByName(rec)
    return shaped


def keyed_messages(df: DataFrame, key: Column, fields: dict[str, Column]) -> DataFrame:
    """``partition_key`` plus a JSON object text built from ``fields``."""
    return df.select(key.cast("string").alias("partition_key"),
                     F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()])).alias("data"))


def publish(records: DataFrame, sink: str, checkpoint: str, fmt: str = "json") -> None:
    """Append keyed records to a record sink exactly once (checkpointed file sink)."""
    run_available(records, checkpoint, "append", fmt=fmt, path=sink)


def ingest_folder(spark: SparkSession, src: str, dst: str, checkpoint: str, schema: StructType,
                  fmt: str = "json", archive: str | None = None, options: dict | None = None) -> None:
    """Load each file that has landed in ``src`` exactly once into the Parquet dataset ``dst``.

    With ``archive``, every loaded file is moved there once the run has
    committed. Files that an interrupted run left behind are moved by the next
    one; a file that lands during a run waits for the next.
    """
    landed = _files(spark, src) if archive else []
    stream = stream_files(spark, fmt, src, schema, None, options)
    run_available(stream, checkpoint, "append", fmt="parquet", path=dst)
    # All that had landed before the run is loaded now.
    if landed:
        path = spark._jvm.org.apache.hadoop.fs.Path
        fs = path(src).getFileSystem(spark._jsc.hadoopConfiguration())
        fs.mkdirs(path(archive))
        for file in landed:
            fs.rename(file, path(path(archive), file.getName()))


def _files(spark: SparkSession, folder: str) -> list:
    """Paths of the files directly in a folder that file streams read (names without a leading dot or underscore)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getPath() for f in found if f.isFile() and f.getPath().getName()[0] not in "._"]
