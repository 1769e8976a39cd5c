"""Brute-force reference implementations of the text operators."""

import re
import string
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list[str] | str, size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def find_duplicate_ngram_positions(
    tokens: list[str], size: int, counts: Counter
) -> set[int]:
    """Return the token positions covered by an n-gram that occurs more than once in ``counts``."""
    duplicate_starts = (
        start for start, ngram in enumerate(ngrams(tokens, size)) if counts[ngram] > 1
    )
    return {
        position
        for start in duplicate_starts
        for position in range(start, start + size)
    }


def find_repeated_positions(texts: list[str | None], size: int) -> list[set[int]]:
    counts = Counter(
        ngram for text in texts for ngram in ngrams(split_words(text), size)
    )
    return [
        find_duplicate_ngram_positions(split_words(text), size, counts)
        for text in texts
    ]


def compute_base_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            find_duplicate_ngram_positions(words, 8, Counter(ngrams(words, 8)))
        ),
    }


def shingles(tokens: list[str] | str, size: int) -> frozenset:
    return frozenset(ngrams(tokens, min(size, len(tokens))) if tokens else ())


def word_shingles(text: str | None, size: int) -> frozenset:
    return shingles(split_words((text or "").translate(_ASCII_LOWER)), size)


def links(
    shingle_sets: Mapping[Hashable, frozenset], threshold_pct: int
) -> dict[tuple, float]:
    """Return the Jaccard similarity of every pair at or above the threshold."""
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                similarities[left_id, right_id] = overlap / (
                    len(left) + len(right) - overlap
                )
    return similarities


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in parents}


def cluster_documents(
    texts: Mapping[int, str | None], size: int, threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {doc_id: word_shingles(text, size) for doc_id, text in texts.items()}
    return components(shingle_sets, links(shingle_sets, threshold_pct))


def remove_duplicate_lines(
    texts: Mapping[int, str], size: int, threshold_pct: int
) -> dict[int, str]:
    distinct_lines = {
        line.strip() for text in texts.values() for line in text.split("\n")
    } - {""}
    roots = components(
        distinct_lines,
        links({line: shingles(line, size) for line in distinct_lines}, threshold_pct),
    )
    seen_roots, result = set(), {}
    for doc_id in sorted(texts):
        retained_lines = []
        for line in texts[doc_id].split("\n"):
            if not line.strip() or roots[line.strip()] not in seen_roots:
                retained_lines.append(line)
                seen_roots.add(roots.get(line.strip()))
        result[doc_id] = "\n".join(retained_lines)
    return result
