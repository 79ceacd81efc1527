"""Labeled text spans, each with a kind, a start and an exclusive end offset in code points."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    """Return a mask with 1 for each character inside a span and 0 elsewhere."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def summarize_spans(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return per-document `n_<kind>` counts and a digest for `rule_kinds`, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", *map(span.getField, Span._fields))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, format_span))

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
