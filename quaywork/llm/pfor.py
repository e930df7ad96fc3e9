"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids.

Follows Zukowski, Héman, Nes and Boncz, "Super-scalar RAM-CPU cache compression"
(2006). All integers are little-endian. Frame layout::

    magic "PFR1" | id count: u32 | byte offset of each block: u32... | blocks

Each block holds 128 ids, and the last block is padded with its final id. Block layout::

    base: u32 | width: u8 | exception count: u8 | exception size: u8
    the low ``width`` bits of each id minus base
    per exception: position in the block: u8 | its remaining high bits, in ``size - 1`` bytes
"""

import math
import struct

import numpy as np

BLOCK_IDS = 128

_MAGIC = b"PFR1"
_FRAME_HEADER = "<4sI"
_INDEX_START = struct.calcsize(_FRAME_HEADER)
_BLOCK_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)


def encode_frame(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """Encode ids, with each block's bit width fitting at least the fraction ``percentile``."""
    if not 0 < percentile <= 1:
        raise ValueError("the percentile must be above 0 and at most 1")
    padded = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK_IDS)])
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_IDS)
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(percentile * BLOCK_IDS) - 1] - bases
    )
    entry_sizes = 1 + (_bit_length(sorted_blocks[:, -1] - bases) - widths + 7) // 8

    deltas = (blocks - bases[:, None]).astype(np.int64)
    high_bits = deltas >> widths[:, None]
    block_indices, positions = np.nonzero(high_bits)
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    block_sizes = (
        _BLOCK_HEADER.itemsize + _packed_bytes(widths) + exception_counts * entry_sizes
    )
    index_end = _INDEX_START + 4 * len(blocks)
    offsets = index_end + np.cumsum(block_sizes) - block_sizes
    frame = np.zeros(index_end + block_sizes.sum(), np.uint8)
    preamble = (
        struct.pack(_FRAME_HEADER, _MAGIC, len(ids)) + offsets.astype("<u4").tobytes()
    )
    frame[:index_end] = np.frombuffer(preamble, np.uint8)

    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, entry_sizes], _BLOCK_HEADER
    )
    frame[_span_indices(offsets, _BLOCK_HEADER.itemsize).ravel()] = np.frombuffer(
        headers, np.uint8
    )
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        span = _span_indices(
            offsets[has_width] + _BLOCK_HEADER.itemsize, _packed_bytes(width)
        )
        frame[span] = _pack_bits(deltas[has_width], width)
    span, used_mask = _exception_bytes(offsets, headers, block_indices)
    entries = (high_bits[block_indices, positions] << 8 | positions).astype("<u8")
    frame[span[used_mask]] = entries.view(np.uint8).reshape(-1, 8)[used_mask]
    return frame.tobytes()


def decode_frame(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    magic, n_ids = struct.unpack_from(_FRAME_HEADER, data)
    if magic != _MAGIC:
        raise ValueError("this is not a frame of token ids")
    stop = n_ids if stop is None else min(stop, n_ids)
    first_block = start // BLOCK_IDS
    end_block = math.ceil(stop / BLOCK_IDS)
    frame = np.frombuffer(data, np.uint8)
    offsets = np.frombuffer(data, "<u4", end_block, _INDEX_START)[first_block:].astype(
        np.int64
    )
    headers = frame[_span_indices(offsets, _BLOCK_HEADER.itemsize).ravel()].view(
        _BLOCK_HEADER
    )
    widths = headers["width"].astype(np.int64)

    deltas = np.zeros((len(offsets), BLOCK_IDS), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        span = _span_indices(
            offsets[has_width] + _BLOCK_HEADER.itemsize, _packed_bytes(width)
        )
        deltas[has_width] = _unpack_bits(frame[span], width)

    block_indices = np.repeat(np.arange(len(offsets)), headers["count"])
    span, used_mask = _exception_bytes(offsets, headers, block_indices)
    entries = np.where(used_mask, frame.take(span, mode="clip"), 0).view("<i8").ravel()
    deltas[block_indices, entries & 0xFF] |= (
        entries >> 8 << widths[block_indices]
    ).astype(np.uint32)

    ids = (deltas + headers["base"][:, None]).ravel().astype("<u4", copy=False)
    return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_bytes(width):
    return width * (BLOCK_IDS // 8)


def _span_indices(offsets: np.ndarray, size: int) -> np.ndarray:
    return offsets[:, None] + np.arange(size)


def _exception_bytes(
    offsets: np.ndarray, headers: np.ndarray, block_indices: np.ndarray
):
    """Return the eight byte offsets starting at each exception entry, and a mask of those used."""
    block_headers = headers[block_indices]
    sizes = block_headers["size"].astype(np.int64)
    entries_start = _BLOCK_HEADER.itemsize + _packed_bytes(
        block_headers["width"].astype(np.int64)
    )
    ranks = np.arange(len(block_indices)) - np.searchsorted(
        block_indices, block_indices
    )
    return (
        _span_indices(offsets[block_indices] + entries_start + ranks * sizes, 8),
        np.arange(8) < sizes[:, None],
    )


def _bit_layout(width: int):
    """Return each position's 64-bit word index and shift, and the positions spanning two words."""
    words, shifts = np.divmod(np.arange(BLOCK_IDS) * width, 64)
    return words, shifts.astype(np.uint64), np.flatnonzero(shifts + width > 64)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    words, shifts, spanning = _bit_layout(width)
    low_bits = (values & (1 << width) - 1).view(np.uint64)
    packed = np.bitwise_or.reduceat(
        low_bits << shifts, np.unique(words, return_index=True)[1], axis=1
    )
    packed[:, words[spanning] + 1] |= low_bits[:, spanning] >> (64 - shifts[spanning])
    return np.ascontiguousarray(packed, "<u8").view(np.uint8)


def _unpack_bits(raw: np.ndarray, width: int) -> np.ndarray:
    words, shifts, spanning = _bit_layout(width)
    packed = raw.view("<u8")
    values = packed[:, words] >> shifts
    values[:, spanning] |= packed[:, words[spanning] + 1] << (64 - shifts[spanning])
    return values & (1 << width) - 1
