"""Tests for scanned pages. All pages, including the corrupt ones, are synthetic."""

import hashlib
import math
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from riskframe.plans.documents import page_model
from riskframe.sources.outputs import Output


def page(seed: int, height: int = 7, width: int = 5) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        256, size=(height, width), dtype=np.uint8
    )


def encode_tiff(
    pixels: np.ndarray,
    byte_order: str = "<",
    deflate: bool = False,
    strip_rows: int = 100,
) -> bytes:
    strips = [
        pixels[top : top + strip_rows].tobytes()
        for top in range(0, len(pixels), strip_rows)
    ]
    strips = [zlib.compress(strip) if deflate else strip for strip in strips]
    sizes = list(map(len, strips))
    ifd_end = 8 + 2 + 8 * 12 + 4
    offsets = list(accumulate([ifd_end + 8 * len(strips), *sizes[:-1]]))
    strip_tag_values = (
        (offsets[0], sizes[0])
        if len(strips) == 1
        else (ifd_end, ifd_end + 4 * len(strips))
    )
    fields = {
        256: pixels.shape[1],
        257: len(pixels),
        258: 8,
        259: 8 if deflate else 1,
        262: 1,
    }
    fields |= {273: strip_tag_values[0], 278: strip_rows, 279: strip_tag_values[1]}
    entries = [
        struct.pack(
            f"{byte_order}HHII", tag, 4, len(strips) if tag in (273, 279) else 1, value
        )
        for tag, value in fields.items()
    ]
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HIH", 42, 8, len(entries)
    )
    offset_table = struct.pack(
        f"{byte_order}{1 + 2 * len(strips)}I", 0, *offsets, *sizes
    )
    return b"".join([header, *entries, offset_table, *strips])


def decode_png(content: bytes) -> np.ndarray:
    chunks, offset = {}, 8
    assert content[:offset] == b"\x89PNG\r\n\x1a\n"
    while offset < len(content):
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        assert zlib.crc32(content[offset + 4 : end]) == int.from_bytes(
            content[end : end + 4]
        )
        chunks[content[offset + 4 : offset + 8]], offset = (
            content[offset + 8 : end],
            end + 4,
        )
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert format_fields == [8, 0, 0, 0, 0]
    assert set(scanlines[:, 0]) == {2}
    return np.cumsum(scanlines[:, 1:], axis=0, dtype=np.uint8)


def reference_lanczos_resize(pixels: np.ndarray, height: int) -> np.ndarray:
    scale, rows = len(pixels) / height, []
    for row in range(height):
        offsets = [
            (source + 0.5 - (row + 0.5) * scale) / max(scale, 1)
            for source in range(len(pixels))
        ]
        weights = [
            np.sinc(offset) * np.sinc(offset / 3) if abs(offset) < 3 else 0
            for offset in offsets
        ]
        rows.append(np.average(pixels, axis=0, weights=weights))
    return np.clip(np.rint(rows), 0, 255)


def test_document_classifier_accuracy_on_test_split(spark, small):
    test_rows = (
        page_model.document_classifier(spark, small)
        .filter("source_split = 'test'")
        .collect()
    )
    assert (
        sum(row.label == row.predicted_label for row in test_rows)
        >= math.ceil(0.5 * len(test_rows))
        > 50
    )
