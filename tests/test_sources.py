"""Reading raw log files and archives; all file contents here are made up for the tests."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import zstandard

from runlens.functions import keys
from runlens.sources import snapshots
from runlens.sources.archives import archive_lines, read_log_archives
from runlens.sources.eventlogs import decoded_lines, read_log_files


def test_plain_file_read_in_splits_is_numbered_in_order(spark):
    folder = tempfile.mkdtemp(prefix="runlens-logs-")
    lines = [json.dumps({"Event": "SparkListenerTaskStart", "n": i, "pad": "x" * 50}) for i in range(3000)]
    with open(os.path.join(folder, "app-1"), "w") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        df = read_log_files(spark, folder)
        assert df.rdd.getNumPartitions() > 1 or df.count() == 3000
        rows = {r["line_no"]: r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(rows) == list(range(1, 3001))
    assert all(json.loads(rows[i])["n"] == i - 1 for i in (1, 1500, 3000))


def test_archive_entries_are_decoded_and_numbered():
    text = "a\nb\nc\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("eventlog_v2_app-1/events_1_app-1.zstd", zstandard.ZstdCompressor().compress(text.encode()))
        z.writestr("app-2", "x\ny")
    got = list(archive_lines("/in/bundle.zip", buf.getvalue()))
    assert got == [("/in/bundle.zip/eventlog_v2_app-1/events_1_app-1.zstd", 1, "a"),
                   ("/in/bundle.zip/eventlog_v2_app-1/events_1_app-1.zstd", 2, "b"),
                   ("/in/bundle.zip/eventlog_v2_app-1/events_1_app-1.zstd", 3, "c"),
                   ("/in/bundle.zip/app-2", 1, "x"), ("/in/bundle.zip/app-2", 2, "y")]


def test_unsupported_codec_is_rejected():
    try:
        list(decoded_lines("events_1_app.lz4.inprogress", io.BytesIO(b"\x00")))
    except ValueError as e:
        assert "codec" in str(e)
    else:
        raise AssertionError("lz4 entry was accepted")


def test_exported_logs_read_back_in_original_order(spark):
    import glob
    import gzip

    from runlens.sources.sinks import export_event_logs
    from tests.helpers import history

    # Made-up logs: a rolling log in two files and a single-file log with a torn line.
    roll = "s3a://x/eventlog_v2_app-5_1"
    rows = []
    for index in (2, 1):
        for n in range(1, 41):
            rows.append({"log_path": f"{roll}/events_{index}_app-5_1", "line_no": n,
                         "line": json.dumps({"Event": "E", "file": index, "n": n})})
    rows += [{"log_path": "hdfs:///y/app-6", "line_no": n, "line": json.dumps({"Event": "E", "n": n})}
             for n in range(1, 11)]
    rows.append({"log_path": "hdfs:///y/app-6", "line_no": 11, "line": '{"Event":"E","n":'})
    out = tempfile.mkdtemp(prefix="runlens-export-") + "/out"
    got = export_event_logs(spark, history(spark, log_lines=rows), out=out, partitions=5)
    seqs = {(r["app_id"], r["seq"]): r["line"] for r in got.collect()}
    assert sorted(k[1] for k in seqs if k[0] == "app-5") == list(range(1, 81))

    def read_back(folder):
        text = []
        for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with gzip.open(f, "rt") as g:
                text += g.read().splitlines()
        return text

    app5 = read_back(os.path.join(out, "app_id=app-5", "attempt_id=1"))
    assert app5 == [json.dumps({"Event": "E", "file": i, "n": n}) for i in (1, 2) for n in range(1, 41)]
    app6 = read_back(os.path.join(out, "app_id=app-6", "attempt_id=__HIVE_DEFAULT_PARTITION__"))
    assert app6[-1] == '{"Event":"E","n":' and len(app6) == 11


def test_zstd_logs_finished_and_in_progress(spark):
    folder = tempfile.mkdtemp(prefix="runlens-zstd-") + "/eventlog_v2_app-8_1"
    os.makedirs(folder)
    # Made-up rolling log: a finished zstd file and a live one whose last frame is cut.
    text = "\n".join(json.dumps({"Event": "E", "n": i}) for i in range(100)) + "\n"
    with open(os.path.join(folder, "events_1_app-8_1.zstd"), "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(text.encode()))
    # A live writer flushes whole blocks as it goes and has not finished the frame.
    writer = zstandard.ZstdCompressor().compressobj()
    live = b""
    for start in range(0, 100, 10):
        chunk = "".join(json.dumps({"Event": "E", "n": i}) + "\n" for i in range(start, start + 10))
        live += writer.compress(chunk.encode()) + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    with open(os.path.join(folder, "events_2_app-8_1.zstd.inprogress"), "wb") as f:
        f.write(live[:-3])
    rows = read_log_files(spark, os.path.dirname(folder)).collect()
    first = sorted((r["line_no"], r["line"]) for r in rows if r["log_path"].endswith(".zstd"))
    assert first == [(i + 1, json.dumps({"Event": "E", "n": i})) for i in range(100)]
    second = sorted(r["line_no"] for r in rows if r["log_path"].endswith(".inprogress"))
    assert second and second == list(range(1, len(second) + 1))


def test_unsupported_codec_files_are_rejected(spark):
    folder = tempfile.mkdtemp(prefix="runlens-lz4-")
    with open(os.path.join(folder, "app-9.lz4"), "wb") as f:
        f.write(b"\x04\x22\x4d\x18")
    try:
        read_log_files(spark, folder)
    except ValueError as e:
        assert "codec" in str(e)
    else:
        raise AssertionError("lz4 log was accepted")


def test_read_event_logs_tags_and_quarantines(spark):
    from runlens.sources.eventlogs import read_event_logs
    folder = tempfile.mkdtemp(prefix="runlens-read-")
    # Made-up single-file log with a torn last line.
    with open(os.path.join(folder, "app-4_2.inprogress"), "w") as f:
        f.write(json.dumps({"Event": "SparkListenerLogStart", "Spark Version": "4.1.2"}) + "\n")
        f.write(json.dumps({"Event": "SparkListenerApplicationStart", "App ID": "app-4",
                            "App Attempt ID": "2", "App Name": "n", "Timestamp": 1, "User": "u"}) + "\n")
        f.write('{"Event":"SparkListenerJobSta\n')
    bad = os.path.join(folder + "-bad")
    rows = read_event_logs(spark, folder, quarantine_to=bad).collect()
    assert [(r["app_id"], r["attempt_id"], r["line_no"]) for r in sorted(rows, key=lambda r: r["line_no"])] == [
        ("app-4", "2", 1), ("app-4", "2", 2)]
    assert [r["line_no"] for r in spark.read.json(bad).collect()] == [3]


def test_live_zstd_log_of_several_frames_in_an_archive_and_alone(spark):
    # Made-up live log: two whole frames, then one that is cut in its last line.
    start = json.dumps({"Event": "SparkListenerApplicationStart", "App ID": "app-7", "App Attempt ID": "3"})
    frames = [zstandard.ZstdCompressor().compress(t.encode()) for t in (start + "\n", '{"Event":"A"}\n')]
    writer = zstandard.ZstdCompressor().compressobj()
    live = b"".join(frames) + writer.compress(b'{"Event":"B"}\n{"Ev') + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    name = "events_1_app-7_3.zstd.inprogress"
    folder = tempfile.mkdtemp(prefix="runlens-live-")
    os.makedirs(folder + "/logs/eventlog_v2_app-7_3")
    with open(f"{folder}/logs/eventlog_v2_app-7_3/{name}", "wb") as f:
        f.write(live)
    lines = {r["line_no"]: r["line"] for r in read_log_files(spark, folder + "/logs").collect()}
    assert lines == {1: start, 2: '{"Event":"A"}', 3: '{"Event":"B"}', 4: '{"Ev'}
    os.makedirs(folder + "/zips")
    with zipfile.ZipFile(folder + "/zips/bundle.zip", "w") as z:
        z.writestr(f"eventlog_v2_app-7_3/{name}", live)
    rows = read_log_archives(spark, folder + "/zips", quarantine_to=folder + "/bad").collect()
    assert sorted((r["line_no"], r["event"], r["app_id"], r["attempt_id"]) for r in rows) == [
        (1, "SparkListenerApplicationStart", "app-7", "3"), (2, "A", "app-7", "3"), (3, "B", "app-7", "3")]
    assert [(r["line_no"], r["line"]) for r in spark.read.json(folder + "/bad").collect()] == [(4, '{"Ev')]


def test_a_larger_table_is_sorted_in_more_partitions_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_OF_A_TASK", 50)
    tasks = spark.range(2000).selectExpr("concat('app-', id div 2 % 40) app_id", "string(id div 2 % 3) attempt_id", "id div 2 task_id", "concat('h', id div 2 % 7) host")
    for key in (["app_id", "attempt_id", "task_id"], ["app_id", "attempt_id", "host"]):
        kept = snapshots.one_row_per_key(tasks, key)
        assert kept.rdd.getNumPartitions() == 40
        assert kept.count() == tasks.select(*key).distinct().count()
