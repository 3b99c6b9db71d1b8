"""Exports from files, from deliveries and from any table."""

import datetime as dt
import glob
import hashlib
import os
from collections import Counter

import pytest

from gleaner.plans import text, training
from gleaner.session import new_run_dir
from gleaner.sinks import tfrecord
from gleaner.sources.blobs import list_files, with_contents
from oracle import assert_same_rows, duck, rows_of_df
from test_training import decode_example, read_records


def _labels(folder):
    """Labels in the shards that count."""
    return sorted(decode_example(p)["label"][0] for name in tfrecord.published_shards(folder)
                  for p in read_records(os.path.join(folder, name)))


def _images(folder, **contents):
    os.makedirs(f"{folder}/images/sub", exist_ok=True)
    for name, content in contents.items():
        with open(f"{folder}/images/{name.replace('__', '/')}", "wb") as f:
            f.write(content)


def test_exports_into_one_folder_do_not_mix(spark, scratch):
    blobs = spark.createDataFrame([("data/images/a", bytearray(b"a"))], "path string, content binary")
    for label in (1, 2):
        manifest = spark.createDataFrame([("m", 1, f"a,{label}")], "source string, line_no long, line string")
        training.export_training_set(spark, manifest, blobs, scratch)
    assert _labels(scratch) == [2]
    assert len(glob.glob(f"{scratch}/*.tfrecord")) > len(tfrecord.published_shards(scratch))
    # A shard that was renamed but never published, as after a crash, doesn't count.
    shard = f"{scratch}/{tfrecord.published_shards(scratch)[0]}"
    with open(shard, "rb") as f, open(f"{scratch}/cifar-10-lost-00000-of-00001.tfrecord", "wb") as lost:
        lost.write(f.read())
    assert _labels(scratch) == [2]
    assert spark.read.format("tfrecord").load(scratch).count() == 1


def test_any_file_name_is_listed_and_read(spark, scratch):
    _images(scratch, _hidden=b"1", plain=b"", sub___x=b"22")
    for name in (".dot", "100% a b.png"):
        with open(f"{scratch}/images/{name}", "wb") as f:
            f.write(name.encode())
    files = with_contents(list_files(spark, f"{scratch}/images"), f"{scratch}/images")
    assert {(r["path"], r["length"], bytes(r["content"])) for r in files.collect()} == {
        ("_hidden", 1, b"1"), ("plain", 0, b""), ("sub/_x", 2, b"22"), (".dot", 4, b".dot"), ("100% a b.png", 12, b"100% a b.png")}
    os.makedirs(f"{scratch}/none")
    assert list_files(spark, f"{scratch}/none").count() == 0


def test_image_folder_export_sets_bad_entries_aside(spark, scratch):
    _images(scratch, a=b"1", b=b"2", sub__c=b"")
    with open(f"{scratch}/labels.csv", "w") as f:
        f.write("a,1\na,2\r\nsub/c,3\n./b,4\n/a,5\nB,6\nb\nb,x\n\nsub,7\n")
    with pytest.raises(training.ExportError):
        training.export_image_folder(spark, f"{scratch}/*.csv", f"{scratch}/images", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
    result = training.export_image_folder(spark, f"{scratch}/*.csv", f"{scratch}/images", f"{scratch}/out", strict=False,
                                          reject_table="folder_rejects", location_root=f"{scratch}/tables")
    assert sorted((r["filename"], r["label"], r["content_length"]) for r in result.rows.collect()) == [("a", 1, 1), ("a", 2, 1), ("sub/c", 3, 0)]
    assert Counter(r["reason"] for r in spark.table("folder_rejects").collect()) == {"missing_file": 4, "no_label": 2, "bad_label": 1}
    assert _labels(f"{scratch}/out") == [1, 2, 3]


LINES, FILES = "source string, line_no long, line string", "source string, path string, modified_at timestamp, content binary"


def expected_deliveries(lines, files):
    """(delivery, source, line_no, filename, label, bytes) by going through the deliveries one by one."""
    folder, last, have, found = {}, {}, [], Counter()
    for delivery in sorted({x[0] for x in lines} | {x[0] for x in files}, key=str.encode):
        folder.update({path: (at, bytes(content)) for source, path, at, content in files if source == delivery})
        have += [x for x in lines if x[0] == delivery]
        for source, line_no, name, label in have:
            file = folder.get(f"data/images/{name}")
            if file and last.get((source, line_no)) != file[0]:
                last[source, line_no] = file[0]
                found[delivery, source, line_no, name, label, len(file[1]), hashlib.md5(file[1]).hexdigest()] += 1
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_deliveries_match_a_plain_version(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    con = duck(root)
    want = expected_deliveries(con.sql(training.MANIFEST_PARSE_SQL).fetchall(),
                               con.sql("SELECT source, path, modified_at, content FROM image_deliveries").fetchall())
    assert Counter(rows_of_df(training.training_export_incremental(spark, root))) == want


def test_a_stop_between_or_inside_deliveries_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    import datetime as dt
    day = lambda n: dt.datetime(2026, 3, n)
    lines = spark.createDataFrame([("d1", 1, "a,1"), ("d1", 2, "late,2"), ("d2", 1, "a,3"), ("d2", 2, "broken"), ("d3", 1, "a,4")], LINES)
    image = lambda source, name, n, content: (source, f"data/images/{name}", day(n), bytearray(content))
    files = spark.createDataFrame([image("d1", "a", 1, b"x"), image("d2", "late", 1, b""), image("d3", "a", 1, b"x"),
                                   image("d4", "a", 2, b"yy")], FILES)
    export = lambda d: training.export_delivery(spark, lines, files, d, scratch)
    export("d1")
    shards = {name: os.path.getmtime(f"{scratch}/{name}") for name in tfrecord.published_shards(scratch)}
    # The run of the second delivery stops when all is computed and nothing is published yet.
    whole = training.write_records
    with monkeypatch.context() as patched:
        patched.setattr(training, "write_records", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            export("d2")
    assert training.write_records is whole and _labels(scratch) == [1]
    for delivery in ("d2", "d2", "d1", "d3", "d4"):
        export(delivery)
    rows = training.delivered_records(spark, files, scratch).collect()
    assert sorted((r["delivery"], r["label"], r["content_length"]) for r in rows) == [
        ("d1", 1, 1), ("d2", 2, 0), ("d2", 3, 1), ("d3", 4, 1), ("d4", 1, 2), ("d4", 3, 2), ("d4", 4, 2)]
    assert _labels(scratch) == [1, 1, 2, 3, 3, 4, 4]
    assert [r["line"] for r in training.delivery_rejects(spark, scratch).collect()] == ["broken"]
    assert all(os.path.getmtime(f"{scratch}/{name}") == at for name, at in shards.items())


def test_row_of_any_table_as_a_record(spark, scratch):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    record, = training.export_rows_of_table(df, f"{scratch}/one").collect()
    assert len(record["record"]) == 78
    rows = [(1, -5, [3, 1 << 40, -1], [], None, "é", [True]), (2, None, None, [0.5], b"\x00", None, []), (3, 1, [1, None], [], b"", "", None)]
    df = spark.createDataFrame(rows, "id long, small short, ints array<long>, reals array<double>, raw binary, t string, flags array<boolean>")
    training.export_rows_of_table(df, f"{scratch}/rows", reject_table="list_rejects", location_root=scratch)
    assert [r["id"] for r in spark.table("list_rejects").collect()] == [3]
    examples = sorted((decode_example(p) for name in tfrecord.published_shards(f"{scratch}/rows")
                       for p in read_records(f"{scratch}/rows/{name}")), key=lambda e: e["id"])
    assert examples == [
        {"flags": [1], "id": [1], "ints": [3, 1 << 40, -1], "reals": [], "small": [-5], "t": ["é".encode()]},
        {"flags": [], "id": [2], "raw": [b"\x00"], "reals": [b"\x00\x00\x00\x3f"]}]
    with pytest.raises(TypeError):
        training.export_rows_of_table(df.selectExpr("struct(id) AS s"), f"{scratch}/bad")


def test_words_of_files(spark, scratch):
    os.makedirs(f"{scratch}/in/deep")
    for name, body in {"a": "b a\r\na", "b": "a", "c": "a", "deep/d": "", "deep/e": "it's b\rb"}.items():
        with open(f"{scratch}/in/{name}.txt", "w", newline="") as f:
            f.write(body)
    counts = text.count_words_in_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert {tuple(r) for r in counts.collect()} == {("a", 4, 3), ("b", 3, 2), ("it's", 1, 1)}
    assert {r["value"] for r in spark.read.text(f"{scratch}/out").collect()} == {"a: 4", "b: 3", "it's: 1"}


def test_waiting_deliveries_are_worked_out_at_once(spark, monkeypatch):
    # Made-up deliveries: a line that waits for its file, a file sent again, one replaced twice, and one with nothing to export.
    day = [dt.datetime(2026, 3, d) for d in range(1, 9)]
    lines = spark.createDataFrame([("a", 1, "x.png,1"), ("a", 2, "late.png,2"), ("b", 1, "x.png,3"), ("b", 2, "bad"), ("d", 1, "x.png,1")],
                                  "source string, line_no long, line string")
    files = spark.createDataFrame([("a", "data/images/x.png", day[0], b"1"), ("b", "data/images/late.png", day[1], b"2"),
                                   ("c", "data/images/x.png", day[0], b"3"), ("d", "data/images/x.png", day[2], b"4"), ("e", "data/images/x.png", day[0], b"")],
                                  "source string, path string, modified_at timestamp, content binary")
    one_by_one, at_once = new_run_dir(spark, "one"), new_run_dir(spark, "all")
    for name in "abcde":
        training.export_delivery(spark, lines, files, name, one_by_one)
    training.export_deliveries(spark, lines, files, ["a"], at_once)
    monkeypatch.setattr(training, "export_delivery", None)
    training.export_deliveries(spark, lines, files, list("edcba"), at_once)
    for read in (lambda place: training.delivered_records(spark, files, place), lambda place: training.delivery_rejects(spark, place)):
        assert sorted(map(tuple, read(at_once).collect())) == sorted(map(tuple, read(one_by_one).collect())) != []
