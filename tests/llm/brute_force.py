"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from xxhash import xxh64_intdigest


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 1


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_near_duplicates(fingerprints, radius):
    """Map each key to the smallest key in its connected component.

    Two keys are linked when the Hamming distance between their fingerprints is at most `radius`.
    """

    def is_within_radius(key, other):
        return ((fingerprints[key] ^ fingerprints[other]) % 2**64).bit_count() <= radius

    component_ids = {}
    for start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            unvisited = fingerprints.keys() - component_ids.keys()
            frontier = [
                key
                for key in unvisited
                if any(is_within_radius(key, other) for other in frontier)
            ]
    return component_ids


def secret_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def personal_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match):
        digits = extract_digits(match)
        doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            13 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(float, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def weighted_log10(training_texts, text, depth):
    """Return the log10 probability of `text` under context-tree weighting.

    Each bit's probability is the ratio of the tree's weighted probability with and without it.
    """

    def iter_bit_events(document):
        data = b"S" * depth + " ".join([*words(lower(document)), "E"]).encode()
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from ((bits[:j], data[i - depth : i], bits[j]) for j in range(8))

    def weighted_prob(events, node_depth):
        estimate = Fraction(1)
        counts = Counter()
        children = defaultdict(list)
        for context, bit in events:
            estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
            counts[bit] += 1
            children[context[-node_depth - 1 :]].append((context, bit))
        if node_depth == depth:
            return estimate
        return (
            estimate
            + math.prod(
                weighted_prob(child, node_depth + 1) for child in children.values()
            )
        ) / 2

    trees = defaultdict(list)
    for prefix, *event in (
        bit_event
        for document in training_texts
        for bit_event in iter_bit_events(document)
    ):
        trees[prefix].append(event)
    return sum(
        math.log10(
            weighted_prob([*trees[prefix], event], 0) / weighted_prob(trees[prefix], 0)
        )
        for prefix, *event in iter_bit_events(text)
    )
