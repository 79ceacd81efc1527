"""Detect personal data (PII) using rules for known formats and bootstrapped context patterns.

Rule matches are seeds, and the words around a seed form context patterns. If most of the other
identifier-like strings a pattern matches are also trusted, the rest are flagged as PII regardless
of format. A pattern that almost always matches ordinary words, such as 'of the _', flags nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from string import ascii_letters, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from spinweave.llm.batches import rebatch_by_text_size
from spinweave.llm.bootstrapping import BootstrapSettings, bootstrap
from spinweave.llm.contexts import count_occurrences, extract_context_patterns
from spinweave.llm.skew import skew_join
from spinweave.llm.spans import SPANS_TYPE, Span, coverage_mask
from spinweave.llm.texts import ids_and_texts
from spinweave.sources.scratch import materialize

RULE_KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"
MIN_IDENTIFIER_LENGTH = 6

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word containing a digit, an at sign or an underscore, plus any digit groups that continue it.
_IDENTIFIER_PATTERN = re.compile(
    r"(?<!\S)[^\s0-9@_]*+[0-9@_]\S*+(?:(?<=[0-9)]) \(?[0-9]\S*+)*+"
)
_STRIP_PUNCTUATION = "".join(char for char in punctuation if char not in "@_+")
_MENTION_SCHEMA = (
    "start bigint, end bigint, is_seed boolean, instance binary, patterns array<string>"
)


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and PII `spans`, and the learned patterns with their confidence.

    Spans are ordered by kind (`RULE_KINDS`, then 'identifier'), then by start offset. Once an
    identifier is discovered, all of its occurrences are flagged. Duplicate rows and rows with null
    ids are preserved, and an empty text has no spans.
    """
    scanned = materialize(
        _scan_documents(documents).withColumn("row", F.monotonically_increasing_id())
    )
    mentions = scanned.select("row", F.inline("mentions"))
    trusted = bootstrap(mentions, partial(count_occurrences, documents), settings)

    span = F.struct(F.lit(IDENTIFIER).alias("kind"), "start", "end")
    discovered = (
        skew_join(
            mentions.where("NOT is_seed"), trusted.instances, "instance", "n_mentions"
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("discovered"))
    )
    pii_spans = scanned.join(discovered, "row", "left").selectExpr(
        "doc_id", "concat(spans, coalesce(discovered, array())) AS spans"
    )
    return pii_spans, trusted.patterns


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain, which is linear unlike a local-part search."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    rev_digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    checksum = sum(rev_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in rev_digits[1::2]
    )
    return 13 <= len(rev_digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _extract_mentions(text: str, seeds: list[Span]) -> list[tuple]:
    """Return mentions for the seeds and for identifier-like strings that do not overlap a seed.

    Each mention includes a digest of its text and its context patterns.
    """
    candidates = [(start, end, True) for _, start, end in seeds]
    covered = coverage_mask(text, seeds)
    for match in _IDENTIFIER_PATTERN.finditer(text):
        start = match.end() - len(match[0].lstrip(_STRIP_PUNCTUATION))
        end = match.start() + len(match[0].rstrip(_STRIP_PUNCTUATION))
        if end - start >= MIN_IDENTIFIER_LENGTH and covered.find(1, start, end) < 0:
            candidates.append((start, end, False))
    return [
        (
            pos,
            end,
            is_seed,
            xxh3_128_digest(text[pos:end].encode()),
            extract_context_patterns(text, pos, end),
        )
        for pos, end, is_seed in candidates
    ]


def _scan_documents(documents: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(
        f"doc_id bigint, spans {SPANS_TYPE}, mentions array<struct<{_MENTION_SCHEMA}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"].to_pylist()
            spans = [find_rule_spans(text) for text in texts]
            mentions = list(map(_extract_mentions, texts, spans))
            yield pa.record_batch([batch["doc_id"], spans, mentions], arrow_schema)

    return ids_and_texts(documents).mapInArrow(scan_batches, schema)
