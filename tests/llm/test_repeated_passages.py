"""Repeated passages against a plain search for every string."""

import random
from collections import Counter

import numpy as np
import pytest

from clickwide.llm import repeated_passages
from clickwide.llm.repeated_passages import cut_repeated_passages, longest_previous_factors, repeated_strings


def plain(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(own[i:i + length] for own in data for i in range(len(own) - length + 1))
    found = set()
    for row, own in enumerate(data):
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if seen[own[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(here and not before for here, before in zip(gone, [False, *gone]))
        found.add((row, len(own), sum(gone), spans, bytes(b for b, out in zip(own, gone) if not out)))
    return found


def made_up_texts(rng, n):
    """Texts with shared passages, near copies, periods and characters of several bytes."""
    def prose(k):
        return "".join(rng.choices("abcdeé日 ", k=k))

    passages = [prose(rng.randint(20, 120)) for _ in range(6)] + ["ab" * 60, "x" * 90]
    texts = [None, "", "short", "x" * 300]
    for _ in range(n):
        text = "".join(rng.choice([prose(rng.randint(1, 40)), rng.choice(passages)]) for _ in range(5))
        texts.append(text)
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            texts += [text[:at] + "!" + text[at + 1:], text]
    return texts


@pytest.mark.parametrize("many", [2000, 2])
def test_equals_a_search_for_every_string(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    for length in (16, 50):
        texts = made_up_texts(random.Random(length), 60)
        docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], "doc_id long, text string, row int, key string")
        assert {(*row[:4], bytes(row[4])) for row in cut_repeated_passages(docs, length).collect()} == plain(texts, length)


def test_repeated_rows_and_no_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:150] + "?" + text[151:])], "doc_id long, text string")
    found = sorted(tuple(row) for row in cut_repeated_passages(docs, 100, digest=True).select("doc_id", "n_removed", "n_spans").collect())
    assert found == [(1, 300, 1), (1, 300, 1), (2, 299, 2)]
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_longest_previous_factors_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(50):
        text = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        order = sorted(range(len(text)), key=lambda i: text[i:])

        def common(i, j):
            return next((k for k in range(len(text)) if text[i + k:i + k + 1] != text[j + k:j + k + 1] or i + k >= len(text)), len(text))

        shared = np.array([0] + [common(a, b) for a, b in zip(order, order[1:])])
        found = longest_previous_factors(np.array(order), shared)
        assert found.tolist() == [max((common(i, j) for j in range(i)), default=0) for i in order]
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        starts = np.arange(max(0, len(text) - 8))
        words = Counter(text[i:i + 9] for i in starts)
        assert repeated_strings(data, starts, 9).tolist() == [words[text[i:i + 9]] > 1 for i in starts]
