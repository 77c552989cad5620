"""Property tests of the PNG/BMP decoder against encoders written here from the file formats."""

import struct
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelfold.functions import codecs

CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _encode_png(samples: np.ndarray, ctype: int, filters: list[int]) -> bytes:
    h = samples.shape[0]
    bpp = CHANNELS[ctype]
    rows = samples.reshape(h, -1).astype(int)
    out = b""
    prev = np.zeros(rows.shape[1], dtype=int)
    for y in range(h):
        row, kind = rows[y], filters[y]
        enc = []
        for i in range(len(row)):
            a = row[i - bpp] if i >= bpp else 0
            b = prev[i]
            c = prev[i - bpp] if i >= bpp else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
            enc.append((row[i] - pred) % 256)
        out += bytes([kind]) + bytes(enc)
        prev = row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    w = samples.shape[1]
    header = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return codecs.PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(out)) + chunk(b"IEND", b"")


def _expected_rgb(samples: np.ndarray, ctype: int) -> np.ndarray:
    if ctype in (0, 4):
        return np.repeat(samples[:, :, :1], 3, axis=2)
    return samples[:, :, :3]


@st.composite
def png_cases(draw):
    h = draw(st.integers(1, 9))
    w = draw(st.integers(1, 9))
    ctype = draw(st.sampled_from(sorted(CHANNELS)))
    seed = draw(st.integers(0, 2**32 - 1))
    filters = draw(st.lists(st.integers(0, 4), min_size=h, max_size=h))
    samples = np.random.default_rng(seed).integers(0, 256, size=(h, w, CHANNELS[ctype]), dtype=np.uint8)
    return samples, ctype, filters


@settings(max_examples=60, deadline=None)
@given(png_cases())
def test_png_round_trip(case):
    samples, ctype, filters = case
    got = codecs.decode(_encode_png(samples, ctype, filters))
    assert got is not None and np.array_equal(got, _expected_rgb(samples, ctype))


@settings(max_examples=40, deadline=None)
@given(png_cases(), st.integers(1, 10_000))
def test_truncated_png_is_never_an_image(case, cut):
    samples, ctype, filters = case
    data = _encode_png(samples, ctype, filters)
    assert codecs.decode(data[: len(data) - 1 - cut % len(data)]) is None


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.booleans(), st.integers(0, 2**32 - 1))
def test_bmp_round_trip(h, w, top_down, seed):
    px = np.random.default_rng(seed).integers(0, 256, size=(h, w, 3), dtype=np.uint8)
    row_bytes = (w * 3 + 3) // 4 * 4
    order = range(h) if top_down else reversed(range(h))
    body = b"".join(px[y, :, ::-1].tobytes().ljust(row_bytes, b"\0") for y in order)
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(body), 0, 0, 0, 0)
    data = header + info + body
    assert np.array_equal(codecs.decode(data), px)
    assert codecs.decode(data[:-1]) is None
