"""Per-image decoding helpers for Arrow-batched UDFs: PNG and BMP bytes to 8-bit RGB.

They run inside Python workers on one image at a time and return ``None`` for anything that
is not a complete, valid file: wrong signature, truncated data, bad chunk checksum, missing
end chunk, or an unsupported layout. Grayscale is repeated into R, G and B; alpha is
dropped without blending; BMP's bottom-up BGR rows come out top-down RGB. The file name
plays no part: the bytes alone decide.

Supported: non-interlaced PNG of every colour type at 8 bits (16-bit samples keep their high
byte; 1/2/4-bit grayscale and palette images are expanded), and uncompressed BMP at 8
(palette), 24 and 32 bits per pixel. Interlaced PNGs are reported as not decodable.
"""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
BMP_SIGNATURE = b"BM"
JPEG_SIGNATURE = b"\xff\xd8"
JPEG_END = 0xD9
# a marker that ends a run of pixel data, which holds only escaped 0xFF bytes and restart markers
JPEG_MARKER = re.compile(rb"\xff+([^\x00\xff\xd0-\xd7])")

# PNG colour type -> samples per pixel
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def decode(data: bytes | None) -> np.ndarray | None:
    """RGB pixels as a ``uint8`` array of shape (height, width, 3), or None."""
    if not data:
        return None
    try:
        if data[:8] == PNG_SIGNATURE:
            return _decode_png(bytes(data))
        if data[:2] == BMP_SIGNATURE:
            return _decode_bmp(bytes(data))
    except (ValueError, struct.error, zlib.error, IndexError):
        return None
    return None


def is_cut_jpeg(data: bytes | None) -> bool:
    """Whether a JPEG file stops before the end marker of its image.

    Segments are skipped by their length, so the end of an embedded preview does not count. Bytes after the
    end marker, such as padding or a second picture, play no part.
    """
    if not data or data[:2] != JPEG_SIGNATURE:
        return False
    at = 2
    while found := JPEG_MARKER.search(data, at):
        if found[1][0] == JPEG_END:
            return False
        at = found.end() + int.from_bytes(data[found.end() : found.end() + 2], "big")
    return True


def encode_png(rgb: np.ndarray) -> bytes:
    """A PNG file of 8-bit RGB pixels."""
    height, width = rgb.shape[:2]
    lines = np.zeros((height, 1 + 3 * width), dtype=np.uint8)
    lines[:, 1:] = rgb.reshape(height, -1)
    parts = [(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)), (b"IDAT", zlib.compress(lines.tobytes())), (b"IEND", b"")]
    return PNG_SIGNATURE + b"".join(struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body)) for kind, body in parts)


def _png_chunks(data: bytes):
    pos = 8
    end = len(data)
    while pos + 8 <= end:
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise ValueError("truncated chunk")
        body = data[pos + 8 : body_end]
        (crc,) = struct.unpack(">I", data[body_end : body_end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = body_end + 4
    raise ValueError("no end chunk")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    kinds = rows[:, 0]
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        kind = kinds[y]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            pad = (-stride) % bpp
            cur = np.cumsum(np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp), axis=0, dtype=np.uint8)
            cur = cur.reshape(-1)[:stride]
        elif kind == 2:
            cur = line + prev
        elif kind == 3:
            cur = _average_row(line, prev, bpp)
        elif kind == 4:
            cur = _paeth_row(line, prev, bpp)
        else:
            raise ValueError("unknown filter")
        out[y] = cur
        prev = cur
    return out


def _average_row(line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    cur = [0] * len(line)
    up = prev.tolist()
    raw = line.tolist()
    for i in range(len(raw)):
        left = cur[i - bpp] if i >= bpp else 0
        cur[i] = (raw[i] + ((left + up[i]) >> 1)) & 0xFF
    return np.array(cur, dtype=np.uint8)


def _paeth_row(line: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    cur = [0] * len(line)
    up = prev.tolist()
    raw = line.tolist()
    for i in range(len(raw)):
        a = cur[i - bpp] if i >= bpp else 0
        b = up[i]
        c = up[i - bpp] if i >= bpp else 0
        p = a + b - c
        pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
        pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
        cur[i] = (raw[i] + pred) & 0xFF
    return np.array(cur, dtype=np.uint8)


def _decode_png(data: bytes) -> np.ndarray | None:
    header = None
    palette = None
    idat = []
    for kind, body in _png_chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        return None
    width, height, depth, ctype, compression, filtering, interlace = header
    if width == 0 or height == 0 or compression != 0 or filtering != 0 or interlace != 0:
        return None
    if ctype not in PNG_CHANNELS or depth not in (1, 2, 4, 8, 16):
        return None
    channels = PNG_CHANNELS[ctype]
    bits = channels * depth
    stride = (width * bits + 7) // 8
    bpp = max(1, bits // 8)
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    need = height * (stride + 1)
    if raw.size < need:
        return None
    lines = _unfilter(raw[:need], height, stride, bpp)
    if depth == 16:
        samples = lines.reshape(height, width * channels, 2)[:, :, 0]
    elif depth == 8:
        samples = lines
    else:
        samples = np.unpackbits(lines, axis=1).reshape(height, -1, depth)
        weights = 1 << np.arange(depth - 1, -1, -1)
        samples = (samples * weights).sum(axis=2)[:, : width * channels].astype(np.uint16)
        if ctype == 0:
            samples = samples * 255 // ((1 << depth) - 1)
        samples = samples.astype(np.uint8)
    px = samples.reshape(height, width, channels)
    if ctype == 3:
        if palette is None or int(px.max()) >= len(palette):
            return None
        return palette[px[:, :, 0]]
    if ctype in (0, 4):
        return np.repeat(px[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(px[:, :, :3])


def _decode_bmp(data: bytes) -> np.ndarray | None:
    if len(data) < 54:
        return None
    (offset,) = struct.unpack("<I", data[10:14])
    (info,) = struct.unpack("<I", data[14:18])
    if info < 40:
        return None
    width, height = struct.unpack("<ii", data[18:26])
    planes, bits = struct.unpack("<HH", data[26:30])
    (compression,) = struct.unpack("<I", data[30:34])
    if width <= 0 or height == 0 or planes != 1 or compression != 0 or bits not in (8, 24, 32):
        return None
    rows = abs(height)
    row_bytes = (width * bits + 31) // 32 * 4
    if offset + row_bytes * rows > len(data):
        return None
    body = np.frombuffer(data, dtype=np.uint8, count=row_bytes * rows, offset=offset).reshape(rows, row_bytes)
    if bits == 8:
        (used,) = struct.unpack("<I", data[46:50])
        entries = used or 256
        table_at = 14 + info
        if table_at + 4 * entries > offset:
            return None
        table = np.frombuffer(data, dtype=np.uint8, count=4 * entries, offset=table_at).reshape(entries, 4)
        idx = body[:, :width]
        if int(idx.max()) >= entries:
            return None
        px = table[idx][:, :, 2::-1]
    else:
        step = bits // 8
        px = body[:, : width * step].reshape(rows, width, step)[:, :, 2::-1]
    if height > 0:
        px = px[::-1]
    return np.ascontiguousarray(px)
