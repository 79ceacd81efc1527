"""Split texts into fragments and cache their tokens, so each distinct word is tokenized once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from spinweave.llm.batches import concat_lists, text_bytes, rebatch_by_text_size

BLOCK_BYTES = 2**25
MAX_CACHE_BYTES = 2**26

# Pre-tokenizer configs, for byte-level and end-of-word vocabularies, that allow safe splitting.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL = {
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class Fragmenter:
    """Splits texts into fragments at boundaries that do not affect tokenization.

    Splits fall before the last whitespace preceding a word and between a letter and punctuation,
    avoiding special tokens. Texts are not split if the tokenizer configuration is unsupported.
    """

    def __init__(self, spark: SparkSession, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        # Lookup table indexed by adjacent bytes: 1 splits before the first, 2 splits between them.
        self._cuts = np.zeros((256, 256), np.uint8)
        if _supports_fragmenting(spec):
            special_tokens = [
                token["content"].encode() for token in spec["added_tokens"]
            ]
            excluded_starts = {
                *_UNICODE_SPACE_LEAD_BYTES,
                *(special[0] for special in special_tokens),
            }
            word_starts = set(range(ord("!"), 256)) - excluded_starts
            safe_punctuation = set(punctuation.encode()).difference(*special_tokens)
            self._cuts[np.ix_(list(whitespace.encode()), list(word_starts))] = 1
            self._cuts[np.ix_(list(ascii_letters.encode()), list(safe_punctuation))] = 2
        # Per-worker cache: each Python worker keeps its own copy of a broadcast value across tasks.
        empty_cache = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        self._memo = spark.sparkContext.broadcast(list(empty_cache))

    def encode(
        self,
        batches: Iterable[pa.RecordBatch],
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> Iterator[pa.RecordBatch]:
        """Replace `text` with `token_ids`. `encode` gets each block's unique uncached fragments."""
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            sub_batches = list(rebatch_by_text_size([block]))
            indices, offsets, unique_fragments = self._number_fragments(sub_batches)
            fragment_tokens = self._recall_or_encode(unique_fragments, encode)
            for batch, batch_offsets in zip(sub_batches, offsets):
                batch_indices, indices = np.split(indices, batch_offsets[-1:])
                token_ids = concat_lists(
                    fragment_tokens.take(batch_indices), batch_offsets
                )
                yield batch.drop_columns("text").append_column("token_ids", token_ids)

    def _recall_or_encode(
        self, unique_fragments: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        cached_fragments, cached_ids = cache = self._memo.value
        matches = pc.index_in(cached_fragments, unique_fragments)
        indices = np.full(len(unique_fragments), -1)
        indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        cache_misses = unique_fragments.filter(indices < 0)
        indices[indices < 0] = len(cached_fragments) + np.arange(len(cache_misses))
        token_ids = pa.concat_arrays([cached_ids, encode(cache_misses)])
        if (
            cached_fragments.nbytes + cache_misses.nbytes + token_ids.nbytes
            <= MAX_CACHE_BYTES
        ):
            cache[:] = pa.concat_arrays([cached_fragments, cache_misses]), token_ids
        return token_ids.take(indices)

    def _number_fragments(
        self, batches: list[pa.RecordBatch]
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...], pa.Array]:
        fragments, offsets = zip(*(self._cut(batch["text"]) for batch in batches))
        dict_encoded = pa.concat_arrays(fragments).dictionary_encode()
        return dict_encoded.indices.to_numpy(), offsets, dict_encoded.dictionary

    def _cut(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into a flat, ordered fragment array and return it with per-text offsets."""
        data, text_offsets = text_bytes(texts)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_types)] = split_types == 1
        is_boundary[1:-1] |= split_types == 2
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = map(pa.py_buffer, (boundaries, data))
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), boundaries.searchsorted(text_offsets)


def _supports_fragmenting(spec: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, *patterns: dict) -> bool:
        return any(pattern.items() <= step.items() for pattern in patterns)

    for token in spec["added_tokens"]:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if (
            is_context_sensitive
            or token["normalized"]
            or token["content"].split() != [token["content"]]
        ):
            return False
    normalizers = get_steps(spec["normalizer"], "normalizers")
    splitter, *other_steps = get_steps(spec["pre_tokenizer"], "pretokenizers") or [{}]
    if matches_any(splitter, _WORD_LEVEL):
        return all(
            matches_any(step, *_SAFE_NORMALIZERS) for step in normalizers + other_steps
        )
    return matches_any(splitter, _BYTE_LEVEL) and not normalizers and not other_steps
