"""Byte-pair encoding and decoding with the vocabulary of a `tokenizers` JSON file.

This module implements merging and decoding. It reuses the tokenizer's own normalizer and
pre-tokenizer, so that Unicode version differences cannot change the token ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spinweave.llm.batches import (
    PIECE_BYTES,
    as_lists,
    concat_lists,
    list_offsets,
    lengths_to_offsets,
    chunk_ranges,
)
from spinweave.llm.fragments import Fragmenter, read_tokenizer
from spinweave.llm.pair_index import MergeRules
from spinweave.llm.texts import doc_id, ids_and_texts

# Limits the number of symbols in one pair index, which uses about 50 bytes per symbol.
INDEX_BYTES = 2**21

# Model and special-token options that are rejected because they would change the token ids.
_UNSUPPORTED_OPTIONS = (
    *(
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    ),
    *("single_word", "lstrip", "rstrip", "normalized"),
)
_UNKNOWN_ID = -1
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

_Batches = Iterator[pa.RecordBatch]


def encode_documents(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id` and `token_ids` for every input row, including duplicates and null ids.

    The token ids match the `tokenizers` library without added special tokens, truncation or
    padding. Empty text produces an empty list. No shuffle is required.
    """
    encode = _make_batch_encoder(
        documents_df.sparkSession, read_tokenizer(tokenizer_file)
    )
    return ids_and_texts(documents_df).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and decoded `text`, including special tokens.

    Null or unknown token ids are skipped, and a null list decodes to an empty string.
    """
    decoder = Decoder(read_tokenizer(tokenizer_file))
    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    return encoded_df.select(doc_id(), token_ids).mapInArrow(
        decoder.add_texts, _DECODED_SCHEMA
    )


def encode_and_decode(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""
    tokenizer_json = read_tokenizer(tokenizer_file)
    encode = _make_batch_encoder(documents_df.sparkSession, tokenizer_json)
    decoder = Decoder(tokenizer_json)
    return ids_and_texts(documents_df).mapInArrow(
        lambda batches: decoder.add_texts(encode(batches)), _DECODED_SCHEMA
    )


def _make_batch_encoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[_Batches], _Batches]:
    return partial(
        Fragmenter(spark, tokenizer_json).encode, encode=Encoder(tokenizer_json).encode
    )


class Encoder:
    """Encodes texts as token ids, skipping out-of-vocabulary characters."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = {
            name
            for config in (model, *added_tokens)
            for name in _UNSUPPORTED_OPTIONS
            if config.get(name)
        }
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE is supported, not {model['type']} with {unsupported}"
            )

        vocab = model["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = _ids_by_code_point(vocab, "")
        self._final_ids = _ids_by_code_point(
            vocab, model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ranges = chunk_ranges(pc.binary_length(texts).to_numpy(), INDEX_BYTES)
        chunks = [
            self._encode_together(texts[start:end].to_pylist()) for start, end in ranges
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _encode_together(self, texts: list[str]) -> pa.ListArray:
        """Encode texts using one lookup table of special tokens followed by distinct words."""
        special_index = {
            content: index for index, content in enumerate(self._special_ids)
        }
        word_index: dict[str, int] = {}
        indices, offsets = [], [0]
        for text in texts:
            for segment in self._special.split(text):
                if segment in special_index:
                    indices.append(special_index[segment])
                else:
                    for word in self._split(segment):
                        indices.append(
                            word_index.setdefault(
                                word, len(special_index) + len(word_index)
                            )
                        )
            offsets.append(len(indices))
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()],
            pa.list_(pa.int32()),
        )
        word_ids = as_lists(*self._merges.apply(*self._spell(list(word_index))))
        token_ids = pa.concat_arrays([special_ids, word_ids]).take(
            pa.array(indices, pa.int32())
        )
        return concat_lists(token_ids, np.array(offsets))

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol id per in-vocabulary character, and the word offsets into them."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids.take(
            code_points[last_indices], mode="clip"
        )
        is_known = symbols != _UNKNOWN_ID
        return symbols[is_known], lengths_to_offsets(is_known)[offsets]


class Decoder:
    """Decodes token ids to text.

    A byte-level decoder restores the original bytes. Otherwise, tokens are joined with spaces.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self._is_byte_level = spec["decoder"] is not None
        if self._is_byte_level and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
        tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        bytes_by_character = _byte_alphabet() if self._is_byte_level else {}

        def token_to_bytes(token: str) -> bytes:
            values = [bytes_by_character.get(character) for character in token]
            return token.encode() if None in values else bytes(values)

        self._ids = pa.array(list(tokens), pa.int32())
        self._spellings = pa.array(map(token_to_bytes, tokens.values()), pa.binary())

    def add_texts(self, batches: _Batches) -> _Batches:
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().to_numpy()
            for start, end in chunk_ranges(lengths, PIECE_BYTES):
                chunk = batch[start:end]
                yield chunk.append_column("text", self.decode(chunk["token_ids"]))

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        indices = pc.index_in(token_ids.flatten(), self._ids)
        offsets = list_offsets(token_ids)
        if indices.null_count:
            offsets = lengths_to_offsets(
                indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = as_lists(self._spellings.take(indices.drop_null()), offsets)
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def _ids_by_code_point(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus `suffix`.

    The last entry is `_UNKNOWN_ID`, a sentinel for all higher code points.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, _UNKNOWN_ID, np.int32)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 characters map to their own byte. The remaining bytes are assigned consecutive
    characters starting at U+0100.
    """
    non_printable = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    printable = {
        chr(value): value for value in range(256) if value not in non_printable
    }
    return printable | {
        chr(256 + index): value for index, value in enumerate(non_printable)
    }
