"""Working on Arrow batches inside tasks, in pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About as much text as is worked on at once. Arrays made from it stay in the processor's cache.
PIECE_BYTES = 2**20

_WHITESPACE = re.compile(rb"\s")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts when the items are laid end to end, then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into ranges that pass `limit` by their last item at most."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*firsts.tolist(), len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about `limit` bytes of `text`, or one longer text."""
    for batch in batches:
        for first, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[first:end]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of texts without nulls, laid end to end, and their offsets in it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of the lists in `lists.flatten()`."""
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Join the lists between each two neighbouring `offsets` into one."""
    return as_lists(lists.flatten(), list_offsets(lists)[offsets])


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """All words of a text in order, a bounded stretch at a time."""
    start = 0
    while start < len(text):
        blank = _WHITESPACE.search(text, start + PIECE_BYTES)
        end = blank.end() if blank else len(text)
        yield text[start:end].split()
        start = end
