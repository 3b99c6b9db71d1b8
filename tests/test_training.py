import glob
import hashlib
import os
import struct
from collections import Counter

import pytest

from gleaner.functions import tfrecord as tfr
from gleaner.plans import training
from oracle import assert_same_rows, duck, rows_of_sql


def _crc32c_bitwise(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ 0x82F63B78 if crc & 1 else crc >> 1
    return crc ^ 0xFFFFFFFF


def _masked(crc: int) -> int:
    return ((((crc >> 15) | (crc << 17)) & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def _read_varint(buf, pos):
    shift = value = 0
    while True:
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return value, pos


def _fields(buf):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        assert key & 7 == 2
        n, pos = _read_varint(buf, pos)
        yield key >> 3, buf[pos:pos + n]
        pos += n


def decode_example(payload: bytes):
    (num, features), = list(_fields(payload))
    out = {}
    for _, entry in _fields(features):
        parts = dict(_fields(entry))
        (kind, body), = list(_fields(parts[2]))
        values = [v for _, v in _fields(body)]
        if kind == 3 and values:
            packed, pos, ints = values[0], 0, []
            while pos < len(packed):
                v, pos = _read_varint(packed, pos)
                ints.append(v - (1 << 64) if v >= 1 << 63 else v)
            values = ints
        out[parts[1].decode()] = values
    return out


def read_records(path):
    data = open(path, "rb").read()
    pos, out = 0, []
    while pos < len(data):
        header = data[pos:pos + 8]
        (n,) = struct.unpack("<Q", header)
        assert struct.unpack("<I", data[pos + 8:pos + 12])[0] == _masked(_crc32c_bitwise(header))
        payload = data[pos + 12:pos + 12 + n]
        assert struct.unpack("<I", data[pos + 12 + n:pos + 16 + n])[0] == _masked(_crc32c_bitwise(payload))
        out.append(payload)
        pos += 16 + n
    return out


def test_record_bytes_match_known_example():
    record = tfr.frame_records(tfr.image_examples([b"abc"], [1]))[0]
    assert record.hex() == ("2800000000000000ff70164a0a260a140a09696d6167655f72617712070a050a03"
                            "6162630a0e0a056c6162656c12051a030a01010b1523f4")


def test_crc_of_payloads_around_block_sizes():
    payloads = [bytes((7 * i + n) % 256 for i in range(n)) for n in (0, 1, 3, 4, 5, 255, 256, 257, 259, 512, 513, 20_000, 0)]
    assert tfr.crc32c_many(payloads).tolist() == [_crc32c_bitwise(p) for p in payloads]


def test_crc_matches_bitwise_reference():
    samples = [b"", b"a", b"123456789", bytes(range(256)) * 3, b"x" * 1000]
    assert list(tfr.crc32c_many(samples)) == [_crc32c_bitwise(s) for s in samples]


def test_negative_label_float_list_and_long_payload():
    payload = tfr.encode_example({"image_raw": ("bytes", [b"z" * 300]), "label": ("int64", [-4]),
                                  "w": ("float", [0.5, 1.0])})
    assert decode_example(payload)["label"] == [-4]
    assert decode_example(payload)["image_raw"] == [b"z" * 300]
    assert struct.unpack("<2f", decode_example(payload)["w"][0]) == (0.5, 1.0)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["manifest_parse", "manifest_rejects", "manifest_missing_files",
                                  "unlisted_blobs"])
def test_manifest_reports_match_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    assert_same_rows(getattr(training, name)(spark, root), root,
                     getattr(training, name.upper() + "_SQL"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_export_writes_checked_shards(spark, data_dir, tables, scratch):
    root = f"{data_dir}/{tables}"
    out = os.path.join(scratch, "shards")
    rows = training.training_export(spark, root, strict=False, output_dir=out)
    assert_same_rows(rows, root, training.TRAINING_EXPORT_SQL)
    shards = sorted(glob.glob(os.path.join(out, "cifar-10-*.tfrecord")))
    assert shards and not [f for f in os.listdir(out) if f.startswith(".")]
    decoded = Counter()
    for shard in shards:
        for payload in read_records(shard):
            ex = decode_example(payload)
            content = ex["image_raw"][0]
            decoded[(ex["label"][0], len(content), hashlib.md5(content).hexdigest())] += 1
    want = Counter((r[1], r[2], r[3]) for r in rows_of_sql(root, training.TRAINING_EXPORT_SQL))
    assert decoded == want


def test_strict_export_fails_before_writing(spark, sf001, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(training.ExportError):
        training.training_export(spark, sf001, strict=True, output_dir=out)
    assert not os.path.exists(out)


def test_feature_record_bytes(spark, sf001):
    got = {(r.source, r.line_no): (r.record_length, r.record_md5)
           for r in training.feature_record_bytes(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.sql(f"SELECT p.source, p.line_no, p.label, b.content FROM ({training.MANIFEST_PARSE_SQL}) p "
                   "JOIN image_blobs b ON b.path = 'data/images/' || p.filename").fetchall()
    want = {}
    for source, line_no, label, content in rows:
        payload = tfr.encode_example({"image_raw": ("bytes", [content]), "label": ("int64", [label])})
        header = struct.pack("<Q", len(payload))
        record = (header + struct.pack("<I", _masked(_crc32c_bitwise(header))) + payload
                  + struct.pack("<I", _masked(_crc32c_bitwise(payload))))
        want[(source, line_no)] = (len(record), hashlib.md5(record).hexdigest())
    assert got == want
