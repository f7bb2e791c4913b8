"""Divergence of sources against the same arithmetic on whole Python numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from clickwide.llm.source_divergence import audit_sources, exact_shares

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang, n_docs in docs.items():
        kept = [term for term, n in n_docs.items() if n >= min_docs]
        sources = [source for own, source in counts if own == lang]
        own = {source: {t: counts[lang, source][t] for t in kept} for source in sources}
        whole = {t: sum(own[s][t] for s in sources) for t in kept}

        def shares(n):
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        p, q = {s: shares(own[s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)}
    return found


def test_equals_plain_arithmetic(spark):
    rng = random.Random(7)
    terms = ["a", "Tree", "tree", "straße", "eightlet", "ninechars", "sixteenletterszz", "seventeenletterss", "longer" * 5, "日本語", "x9y", "É"]
    rows = [(" ".join(rng.choices(terms, k=rng.randint(0, 30))) if rng.random() > 0.05 else None,
             rng.choice(["en", "de", None]), rng.choice(["web", "web", "web", "books", None])) for _ in range(150)]
    rows += [("only here", "fr", "web"), (None, "fr", "books"), ("a-b\x00c " * 500, "en", "empty"), ("12 !", "en", "digits")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, n long")
    found = audit_sources(docs, top=4)
    got = [tuple(row) for row in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 3, 4)
    assert audit_sources(docs.limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_64_bit_products():
    counts, totals = np.array([[0, 4 * 10**12], [7, 0]]), np.array([7, 4 * 10**12])
    assert exact_shares(counts, totals, 2).tolist() == [[1 + 10**9 * (int(c) + 1) // (int(t) + 2) for c, t in zip(row, totals)] for row in counts]
