"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import re
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last_key(doc_id):
    """Return a sort key that orders IDs ascending, with nulls last."""
    return (doc_id is None, doc_id or 0)


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    offsets = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[offset : offset + shingle_size]).encode(), 42)
        for offset in offsets
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def cluster_fingerprints(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return connected_components(fingerprints, edges)


def flags_to_spans(flags):
    spans, offset = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        spans += [(offset, offset + length)] * flag
        offset += length
    return spans


def remove_repeated_spans(sequences, window_size, within_document):
    """Yield (doc_id, unit count, removed spans, retained units) for each (doc_id, units) pair."""

    def iter_windows(doc_id, units):
        for offset in range(len(units) - window_size + 1):
            yield offset, units[offset : offset + window_size], (
                nulls_last_key(doc_id),
                offset if within_document else 0,
            )

    first_occurrence = {}
    for doc_id, units in sequences:
        for _, window, position in iter_windows(doc_id, units):
            first_occurrence[window] = min(
                position, first_occurrence.get(window, position)
            )
    for doc_id, units in sequences:
        removal_mask = [False] * len(units)
        for offset, window, position in iter_windows(doc_id, units):
            if first_occurrence[window] < position:
                removal_mask[offset : offset + window_size] = [True] * window_size
        retained = [
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        ]
        yield doc_id, len(units), flags_to_spans(removal_mask), retained
