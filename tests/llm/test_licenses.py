"""Licence passages against a full alignment of every template."""

import random

import pyarrow as pa
import pytest

from clickwide.llm.alignment import align
from clickwide.llm.licenses import TemplateIndex, standard_templates
from clickwide.llm.words import NOT_ALNUM, split_words

TEMPLATES = [t for t in standard_templates() if len(t[1]) < 4000]


def best_templates(index, text, min_coverage=0.8, min_words=12):
    """Coverage by the templates that have most words in the text, or up to two fewer by chance."""
    words = split_words(pa.array([text]), breaks=NOT_ALNUM).hashes
    found = {}
    for k, length in enumerate(index.length):
        match = align(index.words.hashes[index.words.first[k]:index.words.first[k + 1]], words)
        if match.matches >= min_coverage * length or match.score >= min_words:
            found[k] = match.matches
    most = max(found.values(), default=0)
    return {(index.names[k], round(n / index.length[k], 6)) for k, n in found.items() if n >= most - 2}


@pytest.mark.parametrize("edits", [0, 3, 8])
def test_equals_a_full_alignment_of_all_templates(edits):
    rng = random.Random(edits)
    index = TemplateIndex(TEMPLATES)
    for _, wording in [t for t in TEMPLATES if len(t[1]) > 300][:6] + rng.sample(TEMPLATES, 12):
        words = wording.split()
        for _ in range(edits if len(words) > 60 else edits // 4):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["changed"], [words[at], "more"]])
        text = " ".join(["some text before it"] * 9 + words + ["and quite another text behind"] * 9)
        found = [(name, round(coverage, 6)) for _, name, coverage, _, _ in index.scan(pa.array([text]), 0.8, 12)]
        expected = best_templates(index, text)
        assert bool(found) == bool(expected) and set(found[:1]) <= expected
