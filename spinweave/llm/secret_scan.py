"""Detect credentials using rules for known formats and a randomness score for other strings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from spinweave.llm.batches import rebatch_by_text_size
from spinweave.llm.randomness import ALPHABET, RandomnessModel
from spinweave.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Span, coverage_mask
from spinweave.llm.texts import ids_and_texts

# Maps each kind of secret to its regex and the minimum length of the `value` group.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
RANDOM = "random"


@dataclass(frozen=True)
class SecretScanner:
    """Scan text for rule matches and random-looking strings.

    A string of at least `min_length` characters is flagged as 'random' if its log-likelihood ratio
    meets both thresholds. Numbers and strings fully covered by rule matches are excluded.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 12.0
    min_bits_per_character: float = 0.5

    def scan(self, text: str) -> list[Span]:
        """Return spans sorted by start, then `RULES` order. Same-kind spans never overlap."""
        spans = [
            Span(kind, *match.span())
            for kind, (pattern, min_length) in RULES.items()
            for match in re.finditer(pattern, text)
            if len(match["value"]) >= min_length
        ]
        covered = coverage_mask(text, spans)
        for match in re.finditer(f"([{ALPHABET}]{{{self.min_length},}})={{0,2}}", text):
            if covered.find(0, *match.span(1)) >= 0 and self.is_random(match[1]):
                spans.append(Span(RANDOM, *match.span()))
        return sorted(spans, key=lambda span: span.start)

    def is_random(self, string: str) -> bool:
        threshold = max(self.min_bits, self.min_bits_per_character * len(string))
        return (
            any(map(str.isalpha, string)) and self.model.evidence(string) >= threshold
        )


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return `doc_id` and secret `spans` for every input row, including duplicates and null ids.

    An empty text has no spans. The scan needs no shuffle and runs in time linear in text length.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            spans = pa.array(
                map(scanner.scan, batch["text"].to_pylist()), ARROW_SPANS_TYPE
            )
            yield batch.drop_columns("text").append_column("spans", spans)

    return ids_and_texts(documents).mapInArrow(
        scan_batches, f"doc_id bigint, spans {SPANS_TYPE}"
    )
