"""Simple-8b encoding: pack as many ids as fit into each 64-bit word (Anh and Moffat, 2010).

The top four bits of a word select how the other 60 are divided into slots, least significant first.
An all-ones slot is an escape: its id is the next entry in a separate escape list, so one outlier
does not force wider slots on its neighbours. Ids are packed in word-aligned blocks, which allows
vectorized coding across blocks and random access to any block. The layout is little-endian:

    header    "S8B1", the bytes per escape (uint32) and the number of ids (uint64)
    offsets   word and escape offsets of each block, followed by the totals (uint32)
    words     uint64
    escapes   uint16 if every id fits, else uint32
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

from spinweave.llm.batches import lengths_to_offsets

# Slot count and slot width in bits for each selector. The first two encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK_IDS = 2048

_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4sIQ"
_PAYLOAD_BITS = 60
# During encoding and decoding, each block is zero-padded to fill its last word.
_STRIDE = BLOCK_IDS + int(SLOTS.max())


def pack(ids: np.ndarray) -> bytes:
    """Pack integers from 0 to 2^32 - 1."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= 2**32:
        raise ValueError("ids must be from 0 to 2^32 - 1")
    id_type = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    blocks = np.pad(ids.astype(id_type), (0, -len(ids) % BLOCK_IDS)).reshape(
        -1, BLOCK_IDS
    )
    values = np.pad(blocks, ((0, 1), (0, _STRIDE - BLOCK_IDS))).ravel()
    best_selectors = _choose_selectors(values)
    starts = _word_starts(best_selectors, len(ids))

    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << _PAYLOAD_BITS
    is_escape = np.zeros(len(values), bool)
    for word_indices, positions, shifts, escape in _group_by_selector(
        selectors, starts
    ):
        slots = np.minimum(values[positions], escape)
        is_escape[positions[slots == escape]] = True
        words[word_indices] |= np.bitwise_or.reduce(slots << shifts)

    escapes = np.flatnonzero(is_escape)
    block_starts = np.arange(len(blocks) + 1) * _STRIDE
    offsets = np.column_stack(
        [pos.searchsorted(block_starts) for pos in (starts, escapes)]
    )
    header = struct.pack(_HEADER_FORMAT, _MAGIC, id_type.itemsize, len(ids))
    return b"".join(
        [header, offsets.astype("<u4").tobytes(), words.data, values[escapes].data]
    )


def unpack(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids in `[start:stop]` as uint32, decoding only the blocks that contain them."""
    magic, escape_bytes, n_ids = struct.unpack_from(_HEADER_FORMAT, packed)
    if magic != _MAGIC:
        raise ValueError("these bytes are not a Simple-8b sequence")
    cursor = struct.calcsize(_HEADER_FORMAT)
    offsets = np.frombuffer(
        packed, "<u4", 2 * (-(-n_ids // BLOCK_IDS) + 1), cursor
    ).reshape(-1, 2)
    n_words, n_escapes = offsets[-1].tolist()
    words = np.frombuffer(packed, "<u8", n_words, cursor := cursor + offsets.nbytes)
    escapes = np.frombuffer(
        packed, f"<u{escape_bytes}", n_escapes, cursor + words.nbytes
    )

    requested = range(n_ids)[start:stop]
    first_block, n_skip = divmod(requested.start, BLOCK_IDS)
    n_blocks = -(-(n_skip + len(requested)) // BLOCK_IDS)
    word_offsets, escape_offsets = (
        offsets[first_block : first_block + n_blocks + 1].astype(np.int64).T
    )
    words = words[word_offsets[0] : word_offsets[-1]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    slot_offsets = lengths_to_offsets(SLOTS[selectors])
    block_shifts = (
        np.arange(n_blocks) * _STRIDE
        - slot_offsets[word_offsets[:-1] - word_offsets[0]]
    )
    starts = slot_offsets[:-1] + block_shifts.repeat(np.diff(word_offsets))

    values = np.zeros(n_blocks * _STRIDE, "<u4")
    is_escape = np.zeros(len(values), bool)
    for word_indices, positions, shifts, escape in _group_by_selector(
        selectors, starts
    ):
        values[positions] = slots = words[word_indices] >> shifts & escape
        is_escape[positions[slots == escape]] = True
    values[np.flatnonzero(is_escape)] = escapes[escape_offsets[0] : escape_offsets[-1]]
    return values.reshape(-1, _STRIDE)[:, :BLOCK_IDS].ravel()[
        n_skip : n_skip + len(requested)
    ]


def _group_by_selector(
    selectors: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.uint64]]:
    """Yield word indices, slot positions, bit shifts and escape code per nonzero-width selector."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if width := WIDTHS[selector]:
            word_indices = np.flatnonzero(selectors == selector)
            slots = np.arange(SLOTS[selector])[:, None]
            shifts = (slots * width).astype(np.uint64)
            yield word_indices, starts[word_indices] + slots, shifts, np.uint64(
                2**width - 1
            )


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Choose the selector that minimizes bits per id, including escapes, at each start position."""
    n_positions = len(values) - SLOTS.max()
    # The high bits hold the cost per id in 1/16-bit units; the low four bits hold the selector.
    best = np.full(n_positions, np.iinfo(np.uint16).max, np.uint16)
    for selector, (n_slots, width) in enumerate(
        zip(SLOTS.tolist(), WIDTHS, strict=True)
    ):
        needs_escape = values >= max(2**width - 1, 1)
        n_escapes = _window_sums(needs_escape.view(np.uint8), n_slots)[:n_positions]
        if width:
            cost = n_escapes * np.uint16(round(16 * 8 * values.itemsize / n_slots) << 4)
        else:
            cost = (n_escapes > 0) * np.uint16(2**15)
        cost += round(16 * 64 / n_slots) << 4 | selector
        np.minimum(best, cost, out=best)
    return best.astype(np.uint8) & 15


def _window_sums(values: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return values
    half_sums = _window_sums(values, size // 2)
    sums = half_sums[: -(size // 2)] + half_sums[size // 2 :]
    return sums[:-1] + values[size - 1 :] if size % 2 else sums


def _word_starts(selectors: np.ndarray, n_ids: int) -> np.ndarray:
    """Return the start position of each word, advancing through all blocks in lockstep."""
    block_offsets = np.arange(0, n_ids, BLOCK_IDS)
    pos = block_offsets // BLOCK_IDS * _STRIDE
    ends = pos + np.minimum(n_ids - block_offsets, BLOCK_IDS)
    is_start = np.zeros(len(selectors), bool)
    while len(pos):
        is_start[pos] = True
        pos = pos + SLOTS[selectors[pos]]
        if not (is_active := pos < ends).all():
            pos, ends = pos[is_active], ends[is_active]
    return np.flatnonzero(is_start)
