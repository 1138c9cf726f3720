"""Plain versions of what the operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    """The smallest node that each node reaches."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def near_duplicate_groups(texts, percent):
    """texts: text by id."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders, shared = defaultdict(list), Counter()
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    for ids in holders.values():
        shared.update((a, b) for k, b in enumerate(ids) for a in ids[:k])
    links = [p for p, n in shared.items() if 100 * n >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    return sets, components(texts, links)


def without_repeats(texts, length):
    """For each text: its words, and those outside windows that start twice."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k : k + length]) for w in words for k in range(len(w) - length + 1))
    kept = []
    for w in words:
        gone = set()
        for k in range(len(w) - length + 1):
            if seen[tuple(w[k : k + length])] > 1:
                gone.update(range(k, k + length))
        kept.append([x for k, x in enumerate(w) if k not in gone])
    return words, kept
