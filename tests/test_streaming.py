"""Stream operators on small files made up for the tests."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from quarry.streaming import core as S


def _write(path, name, lines, mtime):
    os.makedirs(path, exist_ok=True)
    p = os.path.join(path, name)
    with open(p, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(p, (mtime, mtime))
    return p


def test_running_sum_emits_changed_keys_and_resumes(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ck")
    first = _write(src, "1.json", [json.dumps({"k": "a", "v": 1}), json.dumps({"k": "b", "v": 2})], 1_000_000)
    stream = S.stream_json(spark, src, first, files_per_trigger=1)
    S.emit_running_sum(stream, "k", "v", out, ck)
    _write(src, "2.json", [json.dumps({"k": "a", "v": 4})], 1_000_100)
    S.emit_running_sum(S.stream_json(spark, src, first, files_per_trigger=1), "k", "v", out, ck)
    S.emit_running_sum(S.stream_json(spark, src, first, files_per_trigger=1), "k", "v", out, ck)
    changes = spark.read.parquet(out)
    by_batch = sorted((r["batch_id"], r["k"], r["total"]) for r in changes.collect())
    assert by_batch == [(0, "a", 1), (0, "b", 2), (1, "a", 5)]
    final = {r["k"]: r["total"] for r in S.latest_per_key(changes, ["k"]).collect()}
    assert final == {"a": 5, "b": 2}


def test_batch_word_count_resets_each_batch(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(src, "p1-0.txt", ["a a"], 1_000_000)
    _write(src, "p2-0.txt", ["a"], 1_000_100)
    stream = S.stream_text(spark, src, files_per_trigger=1)
    key = F.regexp_extract("file_name", r"^(.*)-[0-9]+\.txt$", 1)
    S.emit_batch_word_counts(stream, out, ck, key)
    rows = sorted((r["batch_key"], r["word"], r["n"]) for r in S.read_batch_word_counts(spark, out).collect())
    assert rows == [("p1", "a", 2), ("p2", "a", 1)]


def test_ingest_twice_loads_each_file_once(spark, tmp_path):
    src, dst, ck, arc = (str(tmp_path / x) for x in ("in", "out", "ck", "arc"))
    schema = "k string, v long"
    from pyspark.sql.types import StructType
    st = StructType.fromDDL(schema)
    _write(src, "1.json", [json.dumps({"k": "a", "v": 1}), json.dumps({"k": "a", "v": 1})], 1_000_000)
    S.ingest_folder(spark, src, dst, ck, st, archive=arc)
    assert not [f for f in os.listdir(src) if f.endswith(".json")] and "1.json" in os.listdir(arc)
    _write(src, "2.json", [json.dumps({"k": "b", "v": 2})], 1_000_100)
    S.ingest_folder(spark, src, dst, ck, st, archive=arc)
    S.ingest_folder(spark, src, dst, ck, st, archive=arc)
    got = sorted((r["k"], r["v"]) for r in spark.read.parquet(dst).collect())
    assert got == [("a", 1), ("a", 1), ("b", 2)]
    assert not [f for f in os.listdir(src) if f.endswith(".json")]


def test_decode_payloads_flags(spark):
    # Made-up sensor payloads, some deliberately broken.
    rows = [("1", b'{"idtemp": "0-1", "data": "21.5", "type": "temperature", "timestamp": "2024-03-01 00:00:01.5"}'),
            ("2", b'{"idtemp": "0-2", "data": "n/a", "type": "temperature", "timestamp": "2024-03-01 00:00:01"}'),
            ("3", b'{"idtemp": "0-3", "data": "75.0", "type": "hydraulic_pressure", "timest'),
            ("4", b'{"idtemp": "0-4", "data": "1.5", "type": "powerfactor", "timestamp": "2024-03-01 00:00:02"}')]
    df = spark.createDataFrame(rows, "sequence_number string, data binary")
    got = {r["sequence_number"]: (r["valid"], r["reading"], r["in_range"]) for r in S.decode_payloads(df).collect()}
    assert got["1"] == (True, 21.5, True)
    assert got["2"][0] is False and got["3"][0] is False
    assert got["4"] == (True, 1.5, False)


def test_plain_payloads_are_read_by_name(spark):
    """The quick way takes only what the thorough one would accept, and both give the same readings."""
    # Made-up sensor payloads, some deliberately broken.
    good = '{"idtemp": "0-é", "data": "21.5", "type": "temperature", "timestamp": "2024-03-01 00:00:01"}'
    quick = [good, " " + good + "\n", good.replace(": ", ":").replace(", ", " ,\t")]
    thorough = [good.replace("}", ', "more": 1}'), good.replace("0-é", "0-\\u00e9")]
    broken = [good + "]", good + good, good + " }", good.replace('"21.5"', "21.5"), good.replace("type", "idtemp"),
              good.replace("type", "Type"), good[:-1], good.replace("0-é", "0-\n")]
    df = spark.createDataFrame([(k, bytearray(x.encode())) for k, x in enumerate(quick + thorough + broken)], "k int, data binary")
    rows = S.decode_payloads(df).withColumn("plain", F.col("data").cast("string").rlike(S._PLAIN)).orderBy("k").collect()
    assert [r.valid for r in rows] == [True] * 5 + [False] * len(broken)
    assert {(r.idtemp, r.reading, r.type, r.event_ts) for r in rows[:5]} == {
        ("0-é", 21.5, "temperature", dt.datetime(2024, 3, 1, 0, 0, 1))}
    assert [r.plain for r in rows[:5]] == [True] * 3 + [False] * 2


def test_broken_payloads_go_to_quarantine_and_the_stream_goes_on(spark, tmp_path):
    # Made-up sensor payloads, most of them deliberately broken.
    payload = '{"idtemp": "0-1", "data": "%s", "type": "temperature", "timestamp": "%s"}'
    good = payload % ("21.5", "2024-02-29 00:00:01.25")
    bad = [payload % ("21.5", "2024-02-31 00:00:01"), payload % ("21.5", "2024-02-01 25:00:01"),
           good.replace('"21.5"', "21.5"), good.replace('"0-1"', '{"a": "b"}'), good.replace('"0-1"', "null"),
           good + " x", good + good, good + "]", good + "} {", good + ", 1", f"[{good}]", good[:-3], "", "null", '"text"']
    raw = [good.encode(), (" " + good + "\n").encode(), *(b.encode() for b in bad), good.encode().replace(b"0-1", b"0-\xff"), None]
    rows = [(f"{k:012d}", "s1", "01", dt.datetime(2024, 3, 1), data) for k, data in enumerate(raw)]
    src, out, quarantine, ck = (str(tmp_path / x) for x in ("in", "good", "bad", "ck"))
    _records(spark, rows, src)
    S.decode_record_log(S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema), out, quarantine, ck)
    decoded = spark.read.parquet(out).collect()
    assert sorted(int(r.sequence_number) for r in decoded) == [0, 1]
    assert {(r.reading, r.event_ts) for r in decoded} == {(21.5, dt.datetime(2024, 2, 29, 0, 0, 1, 250_000))}
    kept = {int(r.sequence_number): r.data for r in spark.read.parquet(quarantine).collect()}
    assert kept == dict(enumerate(raw[2:], 2))


def _reading(number, event, value="21"):
    # Made-up sensor record.
    data = f'{{"idtemp": "1", "data": "{value}", "type": "temperature", "timestamp": "{event}"}}'
    return f"{number:012d}", "s1", "01", dt.datetime(2024, 3, 1), data.encode()


def test_a_batch_opens_only_its_own_key_ranges(spark, tmp_path):
    src, good, bad, ck = (str(tmp_path / x) for x in ("in", "good", "bad", "ck"))
    at = "2024-03-01 00:00:00"
    for rows in ([_reading(5, at), _reading(7_000_005, at)], [_reading(5, at), _reading(6, at), _reading(9_000_000, at)]):
        spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, "
                                    "arrival_ts timestamp_ntz, data binary").write.mode("append").parquet(src)
        S.decode_record_log(S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema), good, bad, ck)
        # A file that can't be read, in a range that the next batch doesn't touch.
        with open(f"{good}/key_range=r000007/batch_id=0/part-broken.parquet", "wb") as file:
            file.write(b"no parquet")
    stored = S.stored_keys(spark, good, "sequence_number", ["000000", "r000000", "r000009", "r000123"])
    assert sorted((int(r.sequence_number), r.batch_id) for r in stored.collect()) == [(5, 0), (6, 1), (9_000_000, 1)]


def test_a_batch_writes_each_key_range_as_one_file(spark, tmp_path):
    """However many tasks decode it; small files slow down every later batch."""
    src, good, bad, ck = (str(tmp_path / x) for x in ("in", "good", "bad", "ck"))
    rows = [_reading(n * 1_000_000 + k, "2024-03-01 00:00:00") for n in range(3) for k in range(40)]
    _records(spark, rows, src)
    S.decode_record_log(S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema), good, bad, ck)
    assert spark.read.parquet(good).count() == 120
    for n in range(3):
        assert len(glob.glob(f"{good}/key_range=r{n:06d}/batch_id=0/part-*.parquet")) == 1


def test_each_payload_is_decoded_once(spark, tmp_path, monkeypatch):
    """Decoding is the dear part, and each batch has several outputs."""
    src, good, bad, ck = (str(tmp_path / x) for x in ("in", "good", "bad", "ck"))
    _records(spark, [_reading(k, "2024-03-01 00:00:00") for k in range(40)], src)
    decoded, decode = spark.sparkContext.accumulator(0), S.decode_payloads

    def count(data):
        decoded.add(1)
        return data

    counted = F.udf(count, "binary").asNondeterministic()
    monkeypatch.setattr(S, "decode_payloads", lambda rows: decode(rows.withColumn("data", counted("data"))))
    S.decode_record_log(S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema), good, bad, ck,
                        on_batch=lambda rows, batch_id: rows.collect())
    assert spark.read.parquet(good).count() == 40
    assert decoded.value == 40


def test_late_readings_count_in_their_own_hour_once(spark, tmp_path):
    src, base, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    arrivals = [[_reading(1, "2024-03-01 10:59:59.9"), _reading(2, "2024-03-01 11:00:00", "30")],
                [_reading(3, "2024-03-01 10:00:00", "24"), _reading(1, "2024-03-01 10:59:59.9")], []]
    for rows in arrivals:
        spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, "
                                    "arrival_ts timestamp_ntz, data binary").write.mode("append").parquet(src)
        hours = S.summarise_record_log(S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema), base, ck)
    got = sorted((r.hour_start.hour, *tuple(r)[1:]) for r in hours.collect())
    assert got == [(10, "temperature", 2, 22.5, 21.0, 24.0, 0), (11, "temperature", 1, 30.0, 30.0, 30.0, 1)]


def test_late_readings_change_silences(spark, tmp_path):
    src, base, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    day = "2024-03-01 10:"
    # Readings made up for the test, as they arrive in four loads.
    arrivals = [([], []),
                (["00:00", "01:00", "05:00.5", "20:00"], [("01:00", "05:00.5"), ("05:00.5", "20:00")]),
                (["10:00", "02:00", "20:00"], [("02:00", "05:00.5"), ("05:00.5", "10:00"), ("10:00", "20:00")]),
                (["03:00", "04:00", "04:00.5", "21:00.000001"],
                 [("05:00.5", "10:00"), ("10:00", "20:00"), ("20:00", "21:00.000001")])]
    number = 0
    for times, want in arrivals:
        rows = [_reading(number + k, day + t) for k, t in enumerate(times)]
        number += len(rows)
        spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, "
                                    "arrival_ts timestamp_ntz, data binary").write.mode("append").parquet(src)
        for _ in range(2):
            found = S.watch_silences(S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema), base, ck)
            got = sorted((r.silent_from.isoformat(" "), r.silent_until.isoformat(" ")) for r in found.collect())
            clock = lambda t: dt.datetime.fromisoformat(day + t).isoformat(" ")
            assert got == [(clock(a), clock(b)) for a, b in want]


def test_select_shards_and_start(spark):
    df = spark.createDataFrame([("9", "s1"), ("10", "s1"), ("11", "s2")], "sequence_number string, shard_id string")
    out = sorted(r[0] for r in S.select_shards(df, ["s1"], "9").collect())
    assert out == ["10"]


def _records(spark, rows, path):
    # Made-up sensor records for the test.
    df = spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, "
                                     "arrival_ts timestamp_ntz, data binary")
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_decode_restart_keeps_each_record_once(spark, tmp_path):
    import glob
    import shutil
    good, quar, ck, land = (str(tmp_path / x) for x in ("good", "quar", "ck", "land"))
    os.makedirs(land)
    t = dt.datetime(2024, 3, 1, 0, 0, 0)
    body = lambda i: json.dumps({"idtemp": f"0-{i}", "data": "21.0", "type": "temperature",
                                 "timestamp": "2024-03-01 00:00:00"}).encode()
    first = [(str(i), "s0", "01", t + dt.timedelta(minutes=i), body(i)) for i in range(5)]
    first.append(("2", "s0", "01", t + dt.timedelta(minutes=2), body(2)))
    second = [(str(i), "s0", "01", t + dt.timedelta(hours=5, minutes=i), body(i)) for i in range(5, 8)]
    second.append(("3", "s0", "01", t + dt.timedelta(minutes=3), body(3)))
    second.append(("9", "s0", "01", t + dt.timedelta(hours=6), b'{"idtemp": "0-9", "da'))
    for n, rows in enumerate([first, second]):
        _records(spark, rows, str(tmp_path / f"stage{n}"))
        part = glob.glob(str(tmp_path / f"stage{n}" / "part-*.parquet"))[0]
        shutil.copyfile(part, os.path.join(land, f"{n}.parquet"))
        os.utime(os.path.join(land, f"{n}.parquet"), (1_000_000 + n, 1_000_000 + n))
        schema = spark.read.parquet(str(tmp_path / "stage0")).schema
        S.decode_record_log(S.stream_files(spark, "parquet", land, schema), good, quar, ck)
    seqs = sorted(r["sequence_number"] for r in spark.read.parquet(good).collect())
    assert seqs == [str(i) for i in range(8)]
    assert [r["sequence_number"] for r in spark.read.parquet(quar).collect()] == ["9"]


def test_publish_rerun_adds_nothing(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    spark.createDataFrame([(1, "Ana", "Silva"), (2, "Bo", "Lee")], "emp_no long, first_name string, last_name string") \
        .write.parquet(src)
    schema = spark.read.parquet(src).schema
    for _ in range(2):
        msgs = S.keyed_messages(S.stream_files(spark, "parquet", src, schema), F.col("emp_no"),
                                {"idvendedor": F.col("emp_no").cast("string"),
                                 "nome": F.concat_ws(" ", "first_name", "last_name")})
        S.publish(msgs, sink, ck)
    rows = sorted((r["partition_key"], json.loads(r["data"])["nome"]) for r in spark.read.json(sink).collect())
    assert rows == [("1", "Ana Silva"), ("2", "Bo Lee")]


def test_start_stream_complete_mode_on_a_timer(spark, tmp_path):
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    first = _write(src, "1.json", [json.dumps({"k": "a", "v": 1}), json.dumps({"k": "a", "v": 2})], 1_000_000)
    seen = []
    q = S.start_stream(S.running_sum(S.stream_json(spark, src, first), "k", "v"), ck, "complete", "1 second",
                       batch_fn=lambda df, bid: seen.append(sorted((r["k"], r["total"]) for r in df.collect())))
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert seen and seen[-1] == [("a", 3)]


def test_late_records_are_kept_and_late_copies_dropped(spark, tmp_path):
    # Made-up sensor payloads.
    def record(number, hour):
        data = f'{{"idtemp": "{number}", "data": "21", "type": "temperature", "timestamp": "2024-03-01 00:00:00"}}'
        return f"{number:012d}", "s1", "01", dt.datetime(2024, 3, 1, hour), bytearray(data.encode())
    schema = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary"
    src, good, bad, ck = (str(tmp_path / x) for x in ("in", "good", "bad", "ck"))
    broken = (*record(9, 1)[:4], bytearray(b"{"))
    for rows in ([record(1, 1), record(1, 1), record(2, 9), broken], [record(3, 2), record(1, 1), broken]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        stream = S.stream_files(spark, "parquet", src, spark.read.parquet(src).schema)
        S.decode_record_log(stream, good, bad, ck)
    assert sorted(r.sequence_number[-1] for r in spark.read.parquet(good).collect()) == ["1", "2", "3"]
    assert [r.sequence_number[-1] for r in spark.read.parquet(bad).collect()] == ["9"]
