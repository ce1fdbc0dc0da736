"""CRC-32 of many byte spans at once, from precomputed contributions.

A CRC is linear: each byte of a message contributes a value that depends only on the
byte and its distance from the message's end, and the contributions are XORed. The
message's length adds a constant. So the checksums of all words of a text need one table
lookup per byte and one XOR reduction over the spans.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0xEDB88320
#: Distances from the end that have a table. Longer spans are cut into blocks of this size.
DISTANCES = 64
#: Blocks whose bytes are looked up together, which bounds the memory of long texts.
BLOCKS_AT_ONCE = 1 << 15


def _byte_table() -> np.ndarray:
    """The register after each byte, starting from zero."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return table


_BYTE = _byte_table()


def _position_tables() -> np.ndarray:
    """Flat ``[distance * 256 + byte]``: a byte's contribution that far from the end."""
    rows = [_BYTE]
    while len(rows) < DISTANCES:
        rows.append((rows[-1] >> np.uint32(8)) ^ _BYTE[rows[-1] & np.uint32(0xFF)])
    return np.concatenate(rows)


def _move(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Registers after the number of zero bytes that ``tables`` stand for."""
    out = tables[0][registers & np.uint32(0xFF)]
    for i in (1, 2, 3):
        out = out ^ tables[i][(registers >> np.uint32(8 * i)) & np.uint32(0xFF)]
    return out


def _zero_tables(powers: int = 40) -> list[np.ndarray]:
    """For each power of two, tables by register byte that append so many zero bytes."""
    places = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    tables = [(places >> np.uint32(8)) ^ _BYTE[places & np.uint32(0xFF)]]
    while len(tables) < powers:
        tables.append(_move(tables[-1], tables[-1]))
    return tables


_PLACES = _position_tables()
_ZEROS = _zero_tables()


def append_zeros(registers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each register after ``counts`` zero bytes."""
    registers = registers.copy()
    for power in range(int(counts.max(initial=0)).bit_length()):
        moved = (counts >> power) & 1 == 1
        registers[moved] = _move(_ZEROS[power], registers[moved])
    return registers


#: The part of a checksum that only depends on the length, for lengths that have a table.
_OF_LENGTH = ~append_zeros(np.full(DISTANCES + 1, 0xFFFFFFFF, np.uint32), np.arange(DISTANCES + 1))


def crc32_of_spans(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of consecutive spans of ``data``, of at least one byte each."""
    blocks = -(-lengths // DISTANCES)
    first = np.cumsum(blocks) - blocks
    sizes = np.full(int(blocks.sum()), DISTANCES)
    sizes[first] = lengths - (blocks - 1) * DISTANCES
    ends = np.cumsum(sizes)
    registers = np.empty(len(sizes), np.uint32)
    for at in range(0, len(sizes), BLOCKS_AT_ONCE):
        size, end = sizes[at : at + BLOCKS_AT_ONCE], ends[at : at + BLOCKS_AT_ONCE]
        low, high = int(end[0] - size[0]), int(end[-1])
        distance = np.repeat(end - 1, size) - np.arange(low, high)
        registers[at : at + len(size)] = np.bitwise_xor.reduceat(_PLACES[distance * 256 + data[low:high]], end - size - low)
    if len(sizes) == len(lengths):
        return registers ^ _OF_LENGTH[lengths]
    after = np.repeat(first + blocks - 1, blocks) - np.arange(len(sizes))
    registers = np.bitwise_xor.reduceat(append_zeros(registers, after * DISTANCES), first)
    return registers ^ ~append_zeros(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
