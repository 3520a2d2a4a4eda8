"""CRC-32 of many short spans of a byte array at once.

CRC-32 is linear: a span's checksum is the XOR of what each byte contributes at
its distance from the span's end, and a constant for the span's length.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64
_ONES = 0xFFFFFFFF


def _contributions() -> np.ndarray:
    """What a byte adds to the register, by its distance from the end."""
    table = np.empty((BLOCK, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(1, BLOCK):
        before = table[distance - 1]
        table[distance] = table[0][before & 0xFF] ^ (before >> 8)
    return table


_TABLE = _contributions()
_FLAT = _TABLE.ravel()
# The register after so many zero bytes.
_LENGTH = np.array([zlib.crc32(bytes(n)) ^ _ONES for n in range(BLOCK + 1)], np.uint32)


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of every ``data[start:end]``; spans may overlap, and none
    is empty.

    Spans are cut into blocks from their end, so only the first may be short. All
    blocks are summed up in one go; those of long spans are then folded into one
    another, the register so far acting like four bytes more at a block's start.
    """
    if not len(starts):
        return np.empty(0, np.uint32)
    blocks = (ends - starts + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    order = np.arange(blocks.sum()) - np.repeat(first, blocks)
    block_ends = np.repeat(ends - (blocks - 1) * BLOCK, blocks) + order * BLOCK
    sizes = np.full(len(order), BLOCK)
    sizes[first] = ends - starts - (blocks - 1) * BLOCK
    at = np.cumsum(sizes) - sizes
    # The distance of every byte from its block's end, and its place in the data.
    distance = np.repeat(at + sizes, sizes) - np.arange(1, sizes.sum() + 1)
    parts = np.bitwise_xor.reduceat(_FLAT[(distance << 8) + data[np.repeat(block_ends, sizes) - 1 - distance]], at)
    register = parts[first] ^ _LENGTH[sizes[first]]
    for turn in range(1, int(blocks.max())):
        longer = np.flatnonzero(blocks > turn)
        before, after = register[longer], parts[first[longer] + turn]
        for byte in range(4):
            after = after ^ _TABLE[BLOCK - 1 - byte][(before >> (8 * byte)) & 0xFF]
        register[longer] = after
    return register ^ np.uint32(_ONES)
