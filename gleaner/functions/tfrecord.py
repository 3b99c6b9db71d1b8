"""TFRecord framing and Example encoding, vectorised over Arrow batches.

A record is: payload length (8 bytes, little-endian), masked CRC32C of those
8 bytes, the payload, masked CRC32C of the payload.  The mask is
``rotate_right(crc, 15) + 0xa282ead8`` modulo 2**32.  The payload is a
serialised ``tf.train.Example`` built here by hand from the protobuf wire
format, so no TensorFlow or protobuf runtime is needed on the executors.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

# CRC-32C (Castagnoli), reflected polynomial; the lookup table is generated.
CRC32C_POLY = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ CRC32C_POLY if c & 1 else c >> 1
        table[i] = c
    return table


_TABLE = _crc_table()


#: Bytes of a payload that are checksummed as one row of a table.
BLOCK = 256


def _skip_tables() -> list[list[int]]:
    """What a checksum becomes after BLOCK zero bytes, for each of its four bytes."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None])
    for _ in range(BLOCK):
        state = _TABLE[state & 0xFF] ^ (state >> 8)
    return state.tolist()


_SKIP = _skip_tables()


def crc32c_many(payloads: list[bytes]) -> np.ndarray:
    """CRC32C of each payload.

    Payloads are cut into blocks, counted from their ends, and all blocks are
    checksummed side by side.  A checksum is linear, so a payload's follows
    from its blocks'.  Time and memory follow the total of bytes.
    """
    counts = [-(-max(len(p), 4) // BLOCK) for p in payloads]
    rows = np.zeros((sum(counts), BLOCK), np.uint8)
    flat, end = rows.reshape(-1), 0
    for payload, n in zip(payloads, counts, strict=True):
        end += n * BLOCK
        start = end - len(payload)
        flat[start:end] = np.frombuffer(payload, np.uint8)
        if len(payload) >= 4:
            flat[start:start + 4] ^= 0xFF  # the same as starting from all ones
    crc = np.zeros(len(rows), np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    of_blocks, at, out = crc.tolist(), 0, np.zeros(len(payloads), np.uint32)
    a, b, c, d = _SKIP
    for i, (payload, n) in enumerate(zip(payloads, counts, strict=True)):
        state = 0
        for block in of_blocks[at:at + n]:
            state = a[state & 0xFF] ^ b[state >> 8 & 0xFF] ^ c[state >> 16 & 0xFF] ^ d[state >> 24] ^ block
        at += n
        if len(payload) < 4:
            state = 0xFFFFFFFF
            for byte in payload:
                state = int(_TABLE[(state ^ byte) & 0xFF]) ^ (state >> 8)
        out[i] = state ^ 0xFFFFFFFF
    return out


def mask(crc: np.ndarray) -> np.ndarray:
    crc = crc.astype(np.uint64)
    rotated = ((crc >> 15) | (crc << 17)) & 0xFFFFFFFF
    return ((rotated + MASK_DELTA) & 0xFFFFFFFF).astype(np.uint32)


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Each payload framed as one TFRecord."""
    headers = [struct.pack("<Q", len(p)) for p in payloads]
    header_crc = mask(crc32c_many(headers))
    payload_crc = mask(crc32c_many(payloads))
    return [h + struct.pack("<I", int(hc)) + p + struct.pack("<I", int(pc))
            for h, hc, p, pc in zip(headers, header_crc, payloads, payload_crc)]


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1  # negative int64 values are encoded as ten-byte two's complement
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _field(number: int, payload: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(payload)) + payload


def packed_feature(kind: str, packed: bytes) -> bytes:
    """One ``Feature`` of packed numbers: a float list (2) or an int64 list (3)."""
    return _field({"float": 2, "int64": 3}[kind], _field(1, packed) if packed else b"")


def encode_feature(kind: str, values) -> bytes:
    """One ``Feature``: a bytes list (1), float list (2) or int64 list (3)."""
    if kind == "bytes":
        return _field(1, b"".join(_field(1, bytes(v)) for v in values))
    if kind == "float":
        return packed_feature(kind, struct.pack(f"<{len(values)}f", *values))
    if kind == "int64":
        return packed_feature(kind, b"".join(_varint(int(v)) for v in values))
    raise ValueError(f"unknown feature kind {kind!r}")


def _entry(name: str, feature: bytes) -> bytes:
    return _field(1, _field(1, name.encode("utf-8")) + _field(2, feature))


def encode_example(features: dict[str, tuple[str, list]]) -> bytes:
    """A serialised ``Example`` with features in ascending key order."""
    return _field(1, b"".join(_entry(key, encode_feature(*features[key])) for key in sorted(features)))


def image_examples(contents: list[bytes], labels: list[int]) -> list[bytes]:
    """Examples holding ``image_raw = [content]`` and ``label = [label]``."""
    return [encode_example({"image_raw": ("bytes", [c]), "label": ("int64", [lab])})
            for c, lab in zip(contents, labels)]


def packed_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All 64-bit integers as varints in a row, and where each one ends."""
    left = values.astype(np.int64).view(np.uint64)
    sizes = np.ones(len(left), np.int64)
    for group in range(1, 10):
        sizes += left >= np.uint64(1 << 7 * group)
    ends = np.cumsum(sizes)
    out, starts = np.zeros(int(sizes.sum()), np.uint8), ends - sizes
    for group in range(10):
        more = sizes > group
        left, sizes, starts = left[more], sizes[more], starts[more]
        if not len(left):
            break
        out[starts + group] = (left & np.uint64(0x7F)).astype(np.uint8) | ((sizes > group + 1) * 0x80).astype(np.uint8)
        left = left >> np.uint64(7)
    return out.tobytes(), ends


def column_features(column: pa.Array) -> list[bytes | None]:
    """The ``Feature`` of every row of a column, None for a null.

    Numbers are packed for the whole column at once; a row's list is a slice
    of that.  A scalar is a list of one.
    """
    listed = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    kind = column.type.value_type if listed else column.type
    if listed:
        offsets = column.offsets.to_numpy()
        values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
        offsets = offsets - offsets[0]
    else:
        values, offsets = column, np.arange(len(column) + 1)
    if pa.types.is_string(kind) or pa.types.is_large_string(kind) or pa.types.is_binary(kind) or pa.types.is_large_binary(kind):
        items = values.cast(pa.large_binary()).to_pylist()
        rows = (encode_feature("bytes", items[a:b]) if ok else None
                for a, b, ok in zip(offsets[:-1], offsets[1:], column.is_valid().to_pylist(), strict=True))
        return list(rows)
    if pa.types.is_floating(kind):
        name, data = "float", values.cast(pa.float32(), safe=False).fill_null(0).to_numpy(zero_copy_only=False).astype("<f4").tobytes()
        bounds = (4 * offsets).tolist()
    elif pa.types.is_integer(kind) or pa.types.is_boolean(kind):
        name = "int64"
        data, ends = packed_varints(values.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
        bounds = np.concatenate([[0], ends])[offsets].tolist()
    else:
        raise TypeError(f"no feature holds values of type {column.type}")
    return [packed_feature(name, data[a:b]) if ok else None
            for a, b, ok in zip(bounds[:-1], bounds[1:], column.is_valid().to_pylist(), strict=True)]


def row_examples(rows: pa.StructArray) -> list[bytes]:
    """An ``Example`` for each row: a feature per column that isn't null, in ascending name order."""
    names = sorted(field.name for field in rows.type)
    columns = [column_features(rows.field(name)) for name in names]
    return [_field(1, b"".join(_entry(name, feature) for name, feature in zip(names, row, strict=True) if feature is not None))
            for row in zip(*columns, strict=True)]
