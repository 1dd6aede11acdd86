"""Brute-force reference implementations of the operators, for small inputs."""

import math
import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def simhash(text: str | None) -> int:
    words = tokenize_lowercase(text)
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def hamming_components(values: list[int], max_distance: int) -> list[int]:
    """Label each unsigned value with the lowest index in its connected component.

    Two values are adjacent if their Hamming distance is at most ``max_distance``.
    """
    bits = np.array(values, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def remove_repeated_runs(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Remove repeated substrings and return each text's removed spans and remaining bytes."""
    contents = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = np.zeros(len(content), bool)
        for offset in range(len(content) - length + 1):
            if ngram_counts[content[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = True
        spans, offset = [], 0
        for is_duplicate, run in groupby(duplicate_mask.tolist()):
            start, offset = offset, offset + len(list(run))
            spans += [(start, offset)] * is_duplicate
        results.append(
            (spans, np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def overlaps(text: str | None, item: str | None) -> bool:
    """Return whether ``text`` and ``item`` match on at least 11 words of an aligned 13-word window.

    Items of 7 to 10 words must match in full. Shorter items never match.
    """
    text_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    if len(item_words) < 7:
        return False
    for shift in range(-len(item_words), len(text_words)):
        matches = [
            0 <= i < len(text_words) and text_words[i] == word
            for i, word in enumerate(item_words, shift)
        ]
        if sum(matches) >= 7:
            if max(sum(matches[i : i + 13]) for i in range(len(matches))) >= min(
                11, len(item_words)
            ):
                return True
    return False


def shaped_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    results = []
    for text in texts:
        frequencies = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in frequencies
        )
        results.append((len(frequencies), sum(map(bool, frequencies)), score))
    return results
