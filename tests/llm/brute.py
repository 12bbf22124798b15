"""Plain versions of the corpus operators, for small tables."""

import re

SPACE = r"[\x20\x09-\x0D]+"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(ids, linked):
    """The smallest id reachable from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def without_repeats(units, length):
    """Per id, which units a window covers that also starts under a smaller id."""
    first = {}
    for i in sorted(units):
        for k in range(len(units[i]) - length + 1):
            first.setdefault(tuple(units[i][k : k + length]), i)
    gone = {}
    for i, row in units.items():
        gone[i] = [False] * len(row)
        for k in range(len(row) - length + 1):
            if first[tuple(row[k : k + length])] < i:
                gone[i][k : k + length] = [True] * length
    return gone
