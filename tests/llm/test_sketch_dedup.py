"""Near-duplicates found by sketches against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from crease.llm.sketch_dedup import near_duplicates, plausible, registers


def components(rows, length, percent):
    sets = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if len(own) >= length else {tuple(own)} - {()})
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and root[i] != root[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [root[j] if x == root[i] else x for x in root]
    smallest = {x: min((r[0] for r, own in zip(rows, root, strict=True) if own == x and r[0] is not None), default=None) for x in set(root)}
    return Counter((r[0], len(s), smallest[x], r[0] == smallest[x]) for r, s, x in zip(rows, sets, root, strict=True))


@pytest.mark.parametrize(("length", "percent"), [(4, 80), (5, 85)])
def test_odd_documents_equal_brute_force(docs, rows, length, percent):
    assert Counter(tuple(r) for r in near_duplicates(docs, length, percent).collect()) == components([r[:2] for r in rows], length, percent)


def test_groups_at_the_limit_equal_brute_force(spark):
    # made-up texts: copies with so many changed words that about half of the pairs are linked
    rng = random.Random(11)
    rows = []
    for group in range(6):
        own = [f"g{group}w{i}" for i in range(300)]
        for _ in range(60):
            changed = set(rng.sample(range(300), rng.randint(3, 22)))
            rows.append((len(rows), " ".join(f"{w}x{rng.random()}" if i in changed else w for i, w in enumerate(own))))
    wanted = components(rows, 4, 80)
    assert 20 < sum(r[3] for r in wanted) < 340
    assert Counter(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == wanted


def test_registers_merge_and_tell_similarity():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2)
    one, other = hashes[:2000], hashes[500:2500]
    both = registers([one, other, hashes[:2500], hashes[:0]])
    assert (np.maximum(both[0], both[1]) == both[2]).all() and not both[3].any()
    assert 0.45 < (both[0] == both[1]).mean() < 0.75
    near = registers([hashes[:2000], hashes[100:2100], hashes[1900:]])
    size = np.array([2000.0])
    assert plausible(near[:1], near[1:2], size, size)[0] and not plausible(near[:1], near[2:], size, np.array([1100.0]))[0]


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0
