"""Phrases against a plain count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from crease.llm.collocations import collocations, merged, permuted


def best_phrases(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            counts[lang].update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    found = []
    for lang, n in counts.items():
        longer = {}
        for phrase, a in n.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if a >= least and j - i < len(phrase):
                        longer[phrase[i:j]] = max(a, longer.get(phrase[i:j], 0))
        own = []
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= least and 100 * longer.get(phrase, 0) < 80 * a:
                score, _, left, right = min((2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k, n[phrase[:k]], n[phrase[k:]]) for k in range(1, len(phrase)))
                own.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(own)[:top])]
    return sorted(found)


def test_phrases_equal_a_plain_count(spark, docs, rows):
    # made-up texts with set phrases
    rng = random.Random(4)
    phrases = ["New York City", "as well as", "one two three four", "été à la plage", "x x x x x x"]
    texts = []
    for i in range(300):
        own = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice("ABCDEFGHIJ") for _ in range(rng.randint(0, 40))]
        texts.append(("".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for w in own), rng.choice(["en", "fr", None, "und"])))
    texts += [(None, "en"), ("", "de"), (" .,;\n", "de")]
    made = spark.createDataFrame(texts, "text string, lang string")
    for top, least in ((2000, 3), (7, 30)):
        wanted = best_phrases(texts, top, least)
        assert len(wanted) > 10
        assert sorted(tuple(r) for r in collocations(made, top, least).collect()) == wanted
    assert sorted(tuple(r) for r in collocations(docs, 50, 5).collect()) == best_phrases([(r[1], r[2]) for r in rows], 50, 5)


def test_filters_lose_nothing():
    rng = np.random.default_rng(2)
    phrases = rng.integers(0, 6, (2000, 3), dtype=np.uint64)
    keys = permuted(phrases)
    assert (permuted(keys, back=True) == phrases).all()
    keys[:, 0] >>= np.uint64(62)  # now different phrases share their first number
    found, counts = merged(keys, np.ones(len(keys), np.int64))
    assert {tuple(k): n for k, n in zip(found.tolist(), counts.tolist(), strict=True)} == Counter(map(tuple, keys.tolist()))


def test_no_documents(no_docs):
    assert collocations(no_docs).count() == 0
