"""Decode the PNG files written by the library."""

import struct
import zlib

import numpy as np


def decode_png_colours(png: bytes) -> np.ndarray:
    """Validate the chunk checksums and return each pixel's ``#RRGGBB`` colour, indexed by row and column."""
    assert png.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, offset = {}, 8
    while offset < len(png):
        (length,) = struct.unpack_from(">I", png, offset)
        body = png[offset + 4 : offset + 8 + length]
        offset = offset + 12 + length
        assert png[offset - 4 : offset] == struct.pack(">I", zlib.crc32(body))
        chunks[body[:4]] = body[4:]
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    palette = np.array(
        [
            f"#{bytes(rgb).hex().upper()}"
            for rgb in struct.iter_unpack("3B", chunks[b"PLTE"])
        ]
    )
    return palette[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, width + 1
        )[:, 1:]
    ]
