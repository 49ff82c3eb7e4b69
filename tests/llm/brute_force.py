"""Brute-force reference implementations of the text operators."""

import itertools
import math
import re
from collections import Counter

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def unigram_scores(training_texts, texts):
    """Yield each text's token count, in-vocabulary token count and log10 probability.

    Probabilities use add-one smoothing. None represents the end token.
    """
    counts = Counter(
        token for text in training_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        frequencies = [counts[token] for token in [*lowercase_words(text), None]]
        yield len(frequencies), sum(map(bool, frequencies)), sum(
            math.log10((c + 1) / total) for c in frequencies
        )


def simhash(text, width=3):
    words = lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(nodes, has_edge):
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in itertools.combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def simhash_groups(rows, max_distance=2):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = connected_components(
        {fp for _, fp in fingerprints}, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, fp in fingerprints
            if fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def find_repeat_removals(texts, width):
    """Yield the removed duplicate spans and remaining bytes of each text, in corpus order."""
    seen = set()
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + width)
            else:
                spans.append((start, start + width))
        removed_offsets = {offset for span in spans for offset in range(*span)}
        yield spans, bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
