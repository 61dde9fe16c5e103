"""Brute-force reference implementations of the corpus operators, over texts keyed by document ID."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def kept_words(texts: dict, window: int) -> dict[int, list[str]]:
    first_seen, remaining_words = {}, {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (
                first_seen.setdefault(" ".join(tokens[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        remaining_words[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
    return remaining_words


def removed_bytes(texts: dict, length: int) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(text[pos : pos + length])
        for text in encoded.values()
        for pos in range(len(text) - length + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if hash_counts[hash(text[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"x" * length
        remaining = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", mask)
        ], remaining
    return results


def shingle_sets(texts: dict, shingle_size: int) -> dict[int, set]:
    tokenized = {doc_id: words(lower_ascii(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            {
                tuple(tokens[pos : pos + shingle_size])
                for pos in range(max(1, len(tokens) - shingle_size + 1))
            }
            if tokens
            else set()
        )
        for doc_id, tokens in tokenized.items()
    }


def similar_pairs(shingles: dict[int, set], percent: int) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(sorted(shingles), 2)
        if 0
        < percent * max(len(shingles[left]), len(shingles[right]))
        <= 100 * min(len(shingles[left]), len(shingles[right]))
        and 100 * len(shingles[left] & shingles[right])
        >= percent * len(shingles[left] | shingles[right])
    }


def duplicate_clusters(
    texts: dict, shingle_size: int, percent: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest ID in its connected component."""
    shingles = shingle_sets(texts, shingle_size)
    adjacency, component_ids = defaultdict(set), {}
    for left, right in similar_pairs(shingles, percent):
        adjacency[left].add(right)
        adjacency[right].add(left)
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def nearest_neighbors(
    vectors: dict, query_ids: list[int], k: int
) -> dict[int, list[int]]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    rankings = {
        query_id: ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        for query_id in query_ids
    }
    return {
        query_id: ranked_ids[ranked_ids != query_id][:k].tolist()
        for query_id, ranked_ids in rankings.items()
    }


def license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def mentions(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    tokens = license_words(text)
    patterns = [(phrase.split(), label) for phrase, label in phrases.items()]
    starts = range(len(tokens))
    return sorted(
        (pos, label)
        for pattern, label in patterns
        for pos in starts
        if tokens[pos : pos + len(pattern)] == pattern
    )


def template_matches(
    text: str | None, templates: tuple, percent: int
) -> list[tuple[int, str, float]]:
    tokens = license_words(text)
    tokenized_templates = [
        (label, license_words(notice)) for label, notice in templates
    ]
    stride = max(len(template) for _, template in tokenized_templates)
    overlaps = (
        (
            pos,
            label,
            len(set(template) & set(tokens[pos : pos + 2 * stride])),
            len(set(template)),
        )
        for pos in range(0, max(1, len(tokens) - stride), stride)
        for label, template in tokenized_templates
    )
    return sorted(
        (pos, label, overlap / size)
        for pos, label, overlap, size in overlaps
        if 100 * overlap >= percent * size
    )


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[pos : pos + 3]) for pos in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def strong_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
