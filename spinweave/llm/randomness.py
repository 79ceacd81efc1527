"""Distinguish random strings from ordinary identifiers using character-level Markov models."""

from __future__ import annotations

from dataclasses import dataclass
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinweave.llm.texts import hash_sample, ids_and_texts
from spinweave.sources.scratch import create_local_table

ALPHABET = ascii_letters + digits + "+/_-"
# Markov order: the number of preceding characters used to predict the next one.
ORDER = 2

# Alphabets commonly used to encode secret keys.
KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
)
# Common words in code identifiers, config keys and paths.
NAME_WORDS = """
    abstract access account add address api application array async attribute auth backup base
    block buffer build by byte cache callback change check class client close code column config
    connection content context control copy count create current data database debug default delete
    description directory display document download element empty enable equal error event exception
    execute export factory field file filter find first flag format from function get global group
    handler header helper http image import index info init input instance interface is item java
    json key label last length level library limit line link list load local lock log main manager
    map max message method min mode model module name network new next node not number object of
    on open option order output package page parse path policy port private process project
    property provider public query queue range read record remove request resource response result
    return run save search select server service session set size source start state status stream
    string support system table task test text thread time timeout to type update url user util
    valid value version view warning window with work write xml zone
""".split()

_N_STATES = len(ALPHABET) + 1
# State 0 represents the start of a string.
_STATES = np.array([ALPHABET.find(chr(code)) + 1 for code in range(256)])
# Each context is smoothed with this pseudocount from the next lower-order distribution, which also
# gets a fixed interpolation weight so that a single rare character cannot dominate the score.
_PRIOR_COUNT = 20
_BACKOFF_WEIGHT = 0.25
_PLAIN_WORD_PATTERN = (
    r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{1,40}+|[A-Z]{1,40}+)(?![A-Za-z0-9])"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios of random to ordinary strings, per context and next character."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on all `sample` strings labelled by `is_random`, skipping nulls.

        Transitions are counted in Spark. The alphabet size bounds the collected result.
        """
        runs = F.explode(
            F.regexp_extract_all("sample", F.lit(f"[{ALPHABET}]+"), 0)
        ).alias("run")
        padded = F.concat(F.lit(" " * ORDER), "run")
        ngrams = F.explode(
            F.regexp_extract_all(padded, F.lit(f"(?=(.{{{ORDER + 1}}}))"), 1)
        )
        ngram_counts = (
            samples.dropna(subset="is_random")
            .select(F.col("is_random").cast("int"), runs)
            .select("is_random", ngrams.alias("step"))
            .groupBy("is_random", "step")
            .count()
            .toArrow()
        )
        states = _encode_states("".join(ngram_counts["step"].to_pylist())).reshape(
            -1, ORDER + 1
        )
        counts = np.zeros((2, *[_N_STATES] * (ORDER + 1)))
        counts[ngram_counts["is_random"].to_numpy(), *states.T] = ngram_counts[
            "count"
        ].to_numpy()
        ordinary_probs, random_probs = map(_smooth_counts, counts)
        return cls(np.log2(random_probs / ordinary_probs).astype(np.float32))

    def evidence(self, string: str) -> float:
        """Return the log2 likelihood ratio of a string over `ALPHABET`; positive means random."""
        states = _encode_states(" " * ORDER + string)
        indices = (states[offset : offset + len(string)] for offset in range(ORDER + 1))
        return float(self.log_ratios[*indices].sum())


def build_default_samples(
    documents: DataFrame,
    n_per_kind: int = 20_000,
    n_documents: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """Build labelled samples for an unlabelled corpus, at most `n_per_kind` of each of three kinds.

    Synthetic keys are labelled random. Identifiers generated from `NAME_WORDS` are labelled
    ordinary, as are plain words from about `n_documents` documents, which adapt the model to the
    corpus's languages.
    """
    rng = Random(seed)
    rows = [(_generate_key(rng), True) for _ in range(n_per_kind)]
    rows += [(_generate_name(rng), False) for _ in range(n_per_kind)]
    texts = hash_sample(ids_and_texts(documents), "doc_id", n_documents)
    word = F.explode(F.regexp_extract_all("text", F.lit(_PLAIN_WORD_PATTERN), 0)).alias(
        "sample"
    )
    words = (
        texts.select(word).distinct().orderBy(F.xxhash64("sample")).limit(n_per_kind)
    )
    synthetic = create_local_table(
        documents.sparkSession, rows, "sample string, is_random boolean"
    )
    return synthetic.union(words.withColumn("is_random", F.lit(False)))


def _generate_key(rng: Random) -> str:
    return "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))


def _generate_name(rng: Random) -> str:
    first, *rest = words = rng.choices(NAME_WORDS, k=rng.randint(2, 5))
    styles = (
        *(separator.join(words) for separator in ("_", "-", "/", "")),
        "_".join(words).upper(),
        "".join(map(str.title, words)),
        first + "".join(map(str.title, rest)),
    )
    suffixes = (
        f"_v{rng.randint(1, 12)}",
        f"-{rng.randint(1990, 2030)}",
        "32",
        "64",
        "256",
    )
    return rng.choice(styles) + (rng.choice(suffixes) if rng.random() < 0.2 else "")


def _encode_states(string: str) -> np.ndarray:
    return _STATES[np.frombuffer(string.encode("ascii", "replace"), np.uint8)]


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, interpolated with the lower-order distribution."""
    lower_order = (
        _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _N_STATES
    )
    probs = (counts + _PRIOR_COUNT * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
    )
    return (1 - _BACKOFF_WEIGHT) * probs + _BACKOFF_WEIGHT * lower_order
