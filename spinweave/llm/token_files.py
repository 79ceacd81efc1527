"""Store a corpus as one stream of token ids, in ascending `doc_id` order, packed with Simple-8b.

    segments/       one file per shard, in stream order. Each record is a batch of whole documents:
                    their `doc_ids` and `lengths`, its `offset` in the `shard`, and the `packed` ids
    manifest.json   the end-of-document token id and each shard's stream offset; written last

Records are stored as uncompressed Parquet so that Spark handles the file commit, which works on
any supported file system and tolerates executor loss.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spinweave.llm.batches import (
    as_lists,
    list_offsets,
    lengths_to_offsets,
    chunk_ranges,
)
from spinweave.llm.fragments import Fragmenter, read_tokenizer
from spinweave.llm.simple8b import pack, unpack
from spinweave.llm.texts import ids_and_texts
from spinweave.sources import files

_SEGMENTS_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"
)
# Records are large, so check the row group size limit after every record.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}
# Limit the text per call, as the tokenizer uses on the order of a hundred bytes per token.
_BYTES_PER_ENCODE_CALL = 2**13


def write_token_files(
    documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0
) -> None:
    """Encode each text without added special tokens, append `end_id`, and write a new folder.

    An empty text produces only `end_id`. Null document ids sort last, ties are broken by a hash of
    the text, and duplicate rows are kept. Each shuffle partition becomes one shard.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    fragmenter = Fragmenter(spark, tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each Spark task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        offset = 0
        for batch in fragmenter.encode(
            batches, partial(_encode, broadcast_tokenizer.value)
        ):
            offsets = list_offsets(batch["token_ids"])
            ids = np.insert(
                batch["token_ids"].flatten().to_numpy(), offsets[1:], end_id
            )
            segment = {
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": as_lists(batch["doc_id"], [0, batch.num_rows]),
                "lengths": [np.diff(offsets) + 1],
                "packed": [pack(ids)],
            }
            yield pa.record_batch(segment)
            offset += len(ids)

    texts_df = ids_and_texts(documents).withColumn("tie", F.xxhash64("text"))
    sort_keys = (F.asc_nulls_last("doc_id"), "tie")
    shards_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    segments_df = shards_df.mapInArrow(pack_shard, _SEGMENTS_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    shard_sizes = dict(
        _read_segments(spark, path).groupBy("shard").sum("n_ids").collect()
    )
    ordered_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)
    )
    *shard_starts, n_ids = accumulate(ordered_sizes, initial=0)
    manifest = {"end_id": end_id, "n_ids": n_ids, "shard_starts": shard_starts}
    files.write_json(spark, f"{path}/manifest.json", manifest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    Both counts include end ids. `ids` holds little-endian uint32, ready for `numpy.frombuffer`.
    """
    shard_starts = files.read_json(spark, f"{path}/manifest.json")["shard_starts"]

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            ids = unpack(segment["packed"].as_py())
            lengths = segment["lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            segment_start = (
                shard_starts[segment["shard"].as_py()] + segment["offset"].as_py()
            )
            buffers = map(
                pa.py_buffer, ((offsets * ids.itemsize).astype(np.int32), ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment_start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(lengths), [None, *buffers]
                    ),
                }
            )

    return _read_segments(spark, path).mapInArrow(
        unpack_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENTS_SCHEMA}, shard int").parquet(
        files.escape_glob(f"{path}/segments")
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks, list_type = [], pa.list_(pa.int32())
    for start, end in chunk_ranges(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_ENCODE_CALL
    ):
        text_batch = texts[start:end].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(text_batch, add_special_tokens=False)
        chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
    return pa.chunked_array(chunks, list_type).combine_chunks()
