"""Non-recursive, linear-time suffix array construction (GSACA).

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
The *Lyndon prefix* of a suffix extends up to the next smaller suffix. The first phase sorts the
suffixes into groups with equal Lyndon prefixes; the second sorts within each group.
"""

import numpy as np

_ALPHABET_SIZE = 256


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text`` in lexicographic order."""
    group_ids, first_rank, previous_smaller = _build_lyndon_groups(text)

    # Suffixes in a group are ordered by what follows their common prefix, which is a smaller
    # suffix. Each ranked suffix therefore induces the ranks of those whose prefix ends just before
    # it. The empty suffix seeds the loop, and each entry is written before the loop reaches it.
    sorted_suffixes = [len(text)] * (len(text) + 1)
    for suffix in sorted_suffixes:
        start = suffix - 1
        while (group := group_ids[start]) >= 0:
            group_ids[start] = -1
            rank = first_rank[group] = first_rank[group] + 1
            sorted_suffixes[rank] = start
            start = previous_smaller[start]
    return np.array(sorted_suffixes[1:], np.int64)


def _build_lyndon_groups(text: bytes) -> tuple[list[int], list[int], list]:
    """Return each suffix's group, each group's first rank, and previous-smaller-suffix pointers.

    Suffixes are initially grouped by first byte. The groups form a doubly linked list and are
    processed in descending order. A processed group's prefix is appended to the prefixes of its
    members' previous smaller suffixes, which therefore move to a new group just above their old
    one. Lists indexed by position have a sentinel at index -1 for "no such suffix".
    """
    group_ids = [*text, -1]
    previous_smaller = [None] * len(group_ids)
    members = [[] for _ in range(_ALPHABET_SIZE + 1)]
    for start, byte in enumerate(text):
        members[byte].append(start)
    prev_group = list(range(-1, _ALPHABET_SIZE))
    next_group = list(range(1, _ALPHABET_SIZE + 2))
    first_rank = [0] * (len(text) + len(members))
    n_unranked = len(text)

    group = _ALPHABET_SIZE
    while (group := prev_group[group]) >= 0:
        pending = []
        for start in members[group]:
            if group_ids[start] == group:
                # Only processed suffixes have a pointer, and none of them is smaller than this one.
                candidate = start - 1
                while (pointer := previous_smaller[candidate]) is not None:
                    candidate = pointer
                previous_smaller[start] = candidate
                pending.append(candidate)
        members[group] = None
        n_unranked = first_rank[group] = n_unranked - len(pending)

        # A prefix that is extended n times has n consecutive entries, and moves up one group in
        # each pass.
        while pending:
            split_groups, deferred, prev_start = {}, [], -1
            for start in pending:
                if start == prev_start:
                    if start >= 0:
                        deferred.append(start)
                    continue
                prev_start = start
                if (old_group := group_ids[start]) in split_groups:
                    new_group = group_ids[start] = split_groups[old_group]
                    members[new_group].append(start)
                else:
                    new_group = group_ids[start] = split_groups[old_group] = len(
                        members
                    )
                    members.append([start])
                    successor = next_group[old_group]
                    prev_group.append(old_group)
                    next_group.append(successor)
                    prev_group[successor] = next_group[old_group] = new_group
            pending = deferred
    return group_ids, first_rank, previous_smaller
