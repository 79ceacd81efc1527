"""Line-first cleaning: remove the lines that are not prose, and reject what loses too much.

Everything is computed within a document's own row by built-in functions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.llm.texts import (
    bind,
    prevent_inlining,
    doc_id,
    has_word,
    split_words,
    sanitized_text,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3

# Phrases of legal footers, consent banners, sharing widgets and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "share this",
    "follow us on",
    "lorem ipsum",
)
# Link texts that make up a whole line of a page's navigation.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "click here",
    "back to top",
    "skip to content",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|>»›•·](?<=\s.)(?!\S)"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>]{2,}"
_SENTENCE_END_PATTERN = r"""(?:[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？][”」』]*+)"""


@dataclass(frozen=True)
class QualityRules:
    """The limits for documents, then those for lines. Lengths are in characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    # Two or more menu separators, or runs of marks, fail a line if they are closer on average.
    min_clutter_spacing: int = 40
    # A longer line that holds a boilerplate phrase is prose about it.
    max_boilerplate_length: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row, repeated rows and null ids too: measures, verdict and `clean_text`.

    `base_failed` marks a text, as given, that has too few words or too many in repeated three-word
    windows; an empty text is one. `kept` also needs `lost_share`, the share of characters in lines
    that fail a rule, to be within its limit. `n_<rule>_lines` counts the lines each rule removes.
    """
    verdict = prevent_inlining(_evaluate_rules(rules)).alias("verdict")
    return documents.select(doc_id(), verdict).select("doc_id", "verdict.*")


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns and without the failing lines.

    Where lines go, an `n_chars` column is brought up to date.
    """
    verdict = prevent_inlining(_evaluate_rules(rules)).alias("verdict")
    kept = documents.select(F.struct("*").alias("row"), verdict).where("verdict.kept")
    row = F.col("row").withField("text", F.col("verdict.clean_text"))
    if "n_chars" in documents.columns:
        length = F.length("verdict.clean_text").cast(
            documents.schema["n_chars"].dataType
        )
        changed = F.col("verdict.lost_share") > 0
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return kept.select(row.alias("row")).select("row.*")


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The first of `LINE_RULES` that the line fails; null for prose and for blank lines.

    Punctuation fails a line in which no sentence ends, or that is strewn with runs of marks. A
    paragraph whose last sentence is merely cut off stays.
    """

    def cluttered_by(pattern: str) -> Column:
        most_allowed = F.greatest(F.length(line) / rules.min_clutter_spacing, F.lit(1))
        return F.regexp_count(line, F.lit(pattern)) > most_allowed

    is_label = line.rlike(
        rf"(?iU)^\W*+{_phrases_to_regex(rules.navigation_labels)}\W*+$"
    )
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_length) & line.rlike(
        rf"(?iu)\b{_phrases_to_regex(rules.boilerplate_phrases)}\b"
    )
    return (
        F.when(~has_word(line), None)
        .when(is_label | cluttered_by(_MENU_SEPARATOR_PATTERN), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN) | cluttered_by(_PUNCTUATION_RUN_PATTERN),
            "punctuation",
        )
    )


def count_repeat_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more. `words` must be bound.

    Sorting numbers is far cheaper than sorting words. So windows are first sorted by a hash, with
    their position in its low bits, and only those that share a hash are compared word by word.
    """
    position_bits = 31

    def window(start: Column) -> list[Column]:
        return [words[start + step if step else start] for step in range(REPEAT_WINDOW)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), position_bits).bitwiseOR(start)

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND(2**position_bits - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hashed)
    suspects = _entries_with_duplicate_keys(
        codes, lambda code: F.shiftright(code, position_bits)
    )
    repeats = _entries_with_duplicate_keys(
        F.transform(suspects, spelled), lambda entry: entry["window"]
    )
    covered = F.transform(
        repeats["start"], lambda at: F.sequence(at, at + (REPEAT_WINDOW - 1))
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another entry has too. Entries must sort by their key first."""

    def with_equal_neighbour(ordered: Column, keys: Column) -> Column:
        def is_shared(_: Column, at: Column) -> Column:
            return (keys[at] == F.get(keys, at + 1)) | (keys[at] == F.get(keys, at - 1))

        return F.filter(ordered, is_shared)

    def among_sorted(ordered: Column) -> Column:
        return bind(
            F.transform(ordered, key), lambda keys: with_equal_neighbour(ordered, keys)
        )

    return bind(F.sort_array(entries), among_sorted)


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _compute_text_metrics(text: Column) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def measures(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                F.filter(F.split(text, "\n"), has_word), count_duplicates
            ),
            "n_repeat_words": count_repeat_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind(split_words(text), measures)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def judged(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("rule")
        )

    def outcome(lines: Column) -> Column:
        def failing(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))

        removed = F.filter(lines, lambda line: line["rule"].isNotNull())
        n_lost = F.length(F.concat_ws("", removed["text"]))
        return F.struct(
            *(F.size(failing(rule)).cast("bigint").alias(rule) for rule in LINE_RULES),
            (n_lost / F.greatest(F.length(text), F.lit(1))).alias("lost_share"),
            F.concat_ws("\n", failing(None)["text"]).alias("text"),
        )

    return bind(F.transform(F.split(text, "\n"), judged), outcome)


def _evaluate_rules(rules: QualityRules) -> Column:
    def decide(found: Column) -> Column:
        base, lines = found["base"], found["lines"]
        base_failed = (base["n_words"] < rules.min_words) | (
            100 * base["n_repeat_words"] > rules.max_repeat_percent * base["n_words"]
        )
        measures = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return F.struct(
            *(base[name].alias(name) for name in measures),
            base_failed.alias("base_failed"),
            (~base_failed & (lines["lost_share"] <= rules.max_lost_share)).alias(
                "kept"
            ),
            *(lines[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
            lines["lost_share"].alias("lost_share"),
            lines["text"].alias("clean_text"),
        )

    def examine(text: Column) -> Column:
        return F.struct(
            _compute_text_metrics(text).alias("base"),
            _clean_lines(text, rules).alias("lines"),
        )

    return bind(bind(sanitized_text(), examine), decide)
