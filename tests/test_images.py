import os
import struct
import tempfile
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from pixelfold.functions import codecs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def files(tables):
    return pq.read_table(f"{tables}/image_files.parquet").to_pylist()


def _png(px: np.ndarray, ctype: int, filt: int = 0) -> bytes:
    h, w = px.shape[:2]
    rows = px.reshape(h, -1)
    raw = b"".join(bytes([filt]) + _filter(rows[y], rows[y - 1] if y else np.zeros_like(rows[y]), filt, px.shape[2] if px.ndim == 3 else 1) for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return codecs.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _filter(row, prev, kind, bpp):
    row = row.astype(int)
    prev = prev.astype(int)
    out = []
    for i in range(len(row)):
        a = row[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        if kind == 0:
            pred = 0
        elif kind == 1:
            pred = a
        elif kind == 2:
            pred = b
        elif kind == 3:
            pred = (a + b) // 2
        else:
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
        out.append((row[i] - pred) % 256)
    return bytes(out)


@pytest.mark.parametrize("filt", [0, 1, 2, 3, 4])
def test_png_filters_round_trip(filt):
    rng = np.random.default_rng(filt)
    px = rng.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    assert np.array_equal(codecs.decode(_png(px, 2, filt)), px)
    rgba = rng.integers(0, 256, size=(4, 3, 4), dtype=np.uint8)
    assert np.array_equal(codecs.decode(_png(rgba, 6, filt)), rgba[:, :, :3])
    gray = rng.integers(0, 256, size=(3, 6, 1), dtype=np.uint8)
    assert np.array_equal(codecs.decode(_png(gray, 0, filt)), np.repeat(gray, 3, axis=2))


def test_truncated_and_junk_are_not_images():
    px = np.zeros((4, 4, 3), dtype=np.uint8)
    good = _png(px, 2)
    assert codecs.decode(good) is not None
    assert codecs.decode(good[:-12]) is None  # no end chunk
    assert codecs.decode(good[:40]) is None
    # made-up non-image bytes for the test
    assert codecs.decode(b"<html><body>not found</body></html>") is None
    assert codecs.decode(b"") is None
    assert codecs.decode(None) is None


def test_bmp_bottom_up_bgr():
    h, w = 2, 3
    px = np.arange(h * w * 3, dtype=np.uint8).reshape(h, w, 3)
    row_bytes = (w * 3 + 3) // 4 * 4
    body = b"".join(px[y, :, ::-1].tobytes().ljust(row_bytes, b"\0") for y in reversed(range(h)))
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 0, 0, 0, 0)
    assert np.array_equal(codecs.decode(header + info + body), px)


def test_decoder_agrees_with_jvm_image_source(spark, files):
    """Spark's image source (the JVM's decoder) reads the same bytes as files; pixels must agree."""
    folder = tempfile.mkdtemp(prefix="pixelfold-img-")
    expected = {}
    for i, r in enumerate(files):
        content = r["content"]
        if content[:8] == codecs.PNG_SIGNATURE or content[:2] == b"BM":
            name = f"{folder}/{i}.{'png' if content[:2] != b'BM' else 'bmp'}"
            with open(name, "wb") as fh:
                fh.write(content)
            expected[f"{i}"] = codecs.decode(content)
    rows = spark.read.format("image").option("dropInvalid", "false").load(folder).select("image.*").collect()
    checked = 0
    for r in rows:
        key = os.path.basename(r.origin).split(".")[0]
        mine = expected[key]
        if r.height == -1:
            assert mine is None, key
            continue
        assert mine is not None, key
        jvm = np.frombuffer(bytes(r.data), dtype=np.uint8).reshape(r.height, r.width, r.nChannels)
        rgb = np.repeat(jvm, 3, axis=2) if r.nChannels == 1 else jvm[:, :, 2::-1][:, :, :3] if r.nChannels == 3 else jvm[:, :, [2, 1, 0]]
        assert np.array_equal(rgb, mine), key
        checked += 1
    assert checked > 50


def _resize_by_definition(px, out_h, out_w):
    def weights(n_in, n_out):
        s = max(1.0, n_in / n_out)
        w = np.zeros((n_out, n_in))
        for i in range(n_out):
            c = (i + 0.5) * n_in / n_out
            for j in range(n_in):
                w[i, j] = max(0.0, 1 - abs(j + 0.5 - c) / s)
            w[i] /= w[i].sum()
        return w

    rows, cols = weights(px.shape[0], out_h), weights(px.shape[1], out_w)
    out = np.zeros((out_h, out_w, 3))
    for c in range(3):
        out[:, :, c] = rows @ px[:, :, c].astype(float) @ cols.T
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def _jvm_jpeg(spark, path, px):
    """Writes a JPEG through the JVM's ImageIO (no Python imaging library is needed)."""
    jvm = spark.sparkContext._jvm
    h, w = px.shape[:2]
    img = jvm.java.awt.image.BufferedImage(w, h, 1)
    for y in range(h):
        for x in range(w):
            r, g, b = (int(v) for v in px[y, x])
            img.setRGB(x, y, (r << 16) | (g << 8) | b)
    jvm.javax.imageio.ImageIO.write(img, "jpg", jvm.java.io.File(path))


def test_image_source_route_matches_codec_and_reads_jpeg(spark):
    from pixelfold.sources import files

    root = tempfile.mkdtemp(prefix="pixelfold-tree-") + "/Test"
    os.makedirs(f"{root}/a+b c", exist_ok=True)
    rng = np.random.default_rng(9)
    png = rng.integers(0, 256, size=(5, 4, 3), dtype=np.uint8)
    with open(f"{root}/a+b c/1_100.jpg", "wb") as fh:
        fh.write(_png(png, 2))
    flat = np.full((8, 8, 3), (200, 40, 90), dtype=np.uint8)
    _jvm_jpeg(spark, f"{root}/a+b c/2_100.jpg", flat)
    # made-up non-image bytes under an image name
    with open(f"{root}/a+b c/3_100.jpg", "wb") as fh:
        fh.write(b"not an image at all")
    got = {os.path.basename(r.path): r for r in files.read_images(spark, root).collect()}
    assert {r.label for r in got.values()} == {"a+b c"}
    assert all(r.path.split("/")[-2] == "a+b c" for r in got.values())
    one = got["1_100.jpg"]
    assert (one.height, one.width) == (5, 4) and bytes(one.rgb) == png.tobytes()
    two = np.frombuffer(bytes(got["2_100.jpg"].rgb), dtype=np.uint8).reshape(8, 8, 3).astype(int)
    assert np.abs(two - flat.astype(int)).max() <= 6
    assert got["3_100.jpg"].rgb is None
