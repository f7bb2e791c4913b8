"""Each text operator against a plain version of itself, on small texts made up here."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwide.llm import (byte_pairs, contamination, jaccard_join, licenses, line_dedup, quality, quality_rules,
                           token_counts, toxicity, urls)
from clickwide.llm.alignment import align
from clickwide.llm.components import connected_components
from clickwide.llm.labelled import join_labels
from clickwide.llm.vocabulary import read_vocabulary, vocabulary_path

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï cödé 日本 😀", "same words " * 3, "same words " * 3, "x" * 5000, "a b\n" * 400]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


def frame(spark, texts, langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], None, None, 0.5, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, words="river stone light moves under old bridge while people walk home from quiet market town".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ed", "ly"]) for _ in range(n))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    import tiktoken

    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.parse_ranks(read_vocabulary(path)))
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("abthein é!\n0'sß😀", k=80)) for _ in range(200)]
    found = by_id(byte_pairs.encode_documents(frame(spark, texts), path))
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert found[i].decoded == (text or "")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices(["the", "ΑΣ", " ", "É", "12", "!", "<|endoftext|>", "\n"], k=12)) for _ in range(200)]
    found = by_id(token_counts.count_tokens(frame(spark, texts), path, limit=100))
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].over_limit, found[i].n_bytes) == (n, n > 100, len((text or "").encode()))


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_banded_distance_equals_the_full_one(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(500):
        left = rng.choices("abcé😀", k=rng.randint(0, 12))
        right = [c for c in left if rng.random() > 0.1] + rng.choices("ab", k=rng.randint(0, 2))
        pairs.append(("".join(left), "".join(right)))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        line_dedup.banded_distance(F.col("a"), F.col("b"), edits).alias("banded"), F.levenshtein("a", "b").alias("full")).collect()
    assert all(row.banded == (row.full if row.full <= edits else None) for row in rows)


def plain_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def lines_repeat(x, y):
    """Whether one line is an edited copy of the other, by the rule that the operator states."""
    if x == y:
        return True
    words = x.split(" "), y.split(" ")
    shorter = min(map(len, words))
    if shorter >= 12:
        return abs(len(words[0]) - len(words[1])) <= 3 and plain_distance(*words) <= (1 if shorter < 80 else 2 if shorter < 240 else 3)
    return max(map(len, words)) < 12 and min(len(x), len(y)) >= 20 and abs(len(x) - len(y)) <= 1 and plain_distance(x, y) <= 1


def test_repeated_lines_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    lines = [prose(rng, n) for n in (7, 9, 11, 12, 13, 14, 30, 79, 80, 81, 120, 240, 300)]
    texts = []
    for _ in range(70):
        own = []
        for line in rng.sample(lines, 3):
            words = line.split(" ")
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], ["new"], [words[at], "more"], [words[at] + "x"], [words[at][1:] or "q"]])
            own.append(" ".join(words))
        texts.append("\n".join([*own, "short"]))
    docs = frame(spark, texts)
    seen, expected = [], set()
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            if any(lines_repeat(line, earlier) for earlier in seen):
                expected.add((i, k))
            seen.append(line)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == expected
    kept = by_id(line_dedup.drop_repeated_lines(docs))
    for i, text in enumerate(texts):
        rest = "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in expected)
        assert (kept[i].text if i in kept else "") == rest


def test_long_lines_with_one_word_replaced_are_found(spark):
    rng = random.Random(8)
    texts = [prose(rng, n) for n in (20, 60, 130, 350) for _ in range(5)]  # about 100 to 2,000 characters
    edited = []
    for text in texts:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "replacement"
        edited.append(" ".join(words))
    found = {tuple(r) for r in line_dedup.repeated_lines(frame(spark, texts + edited)).collect()}
    assert found == {(len(texts) + i, 0) for i in range(len(texts))}


def test_short_lines_repeat_and_headings_stay(spark):
    texts = ["Summary\nthe first text of all is this one\n\nSummary\n \nhere is another line of some length",
             "Summary\n\nthe first text of all is that one\nSummary\nhere is another lime of some length\nok",
             "Summary\nnothing like it was said before\nok"]
    docs = frame(spark, texts)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(0, 3), (1, 0), (1, 3), (1, 4), (2, 0), (2, 2)}
    kept = by_id(line_dedup.drop_repeated_lines(docs))
    assert [kept[i].text for i in range(3)] == [
        texts[0], "Summary\n\nthe first text of all is that one\nok", "Summary\nnothing like it was said before"]


def test_similar_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = prose(rng, rng.choice([4, 40, 300])).split()
        for _ in range(5):
            own = list(words)
            for _ in range(rng.choice([0, 1, 2, len(own) // 20])):
                own[rng.randrange(len(own))] = rng.choice(["new", "other"])
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = by_id(jaccard_join.similar_groups(frame(spark, texts), words=3, percent=80))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part_key_and_others_rarely_do(percent):
    rng = np.random.default_rng(7)
    held = Counter()
    for n in [1, 2, 5, 12, 40, 100] * 40:
        own = np.unique(rng.integers(0, 2 ** 63, n).astype(np.uint64))
        least = -(-len(own) * percent // 100)  # a subset of this size is just similar enough
        part = rng.permutation(own)[:least]
        assert np.isin(jaccard_join.part_keys(own, percent)[0], jaccard_join.part_keys(np.sort(part), percent)[0]).any()
    for _ in range(2000):
        held.update(set(jaccard_join.part_keys(np.unique(rng.integers(0, 2 ** 63, 100).astype(np.uint64)), percent)[0].tolist()))
    assert max(held.values()) < 40


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_contamination_finds_edited_copies_only(spark):
    rng = random.Random(5)
    items = [prose(rng, 30, [f"w{rng.randrange(3000)}" for _ in range(500)]) for _ in range(5)]
    edited = items[1].split()
    edited[5], edited[17] = "changed", "words"
    del edited[22]
    texts = [prose(rng, 200), prose(rng, 50) + " " + items[0].upper() + " end", " ".join(edited), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(9, None), (10, "two words")], "item_id long, text string")
    docs = frame(spark, texts)
    found = {(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)} and found[1, 0] == 1 and 0.7 < found[2, 1] < 1
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {0, 3, 4}
    assert contamination.find_contamination(docs, benchmark.limit(0)).isEmpty()


@pytest.mark.parametrize("copies", [0, 3])
@pytest.mark.parametrize("every", [3, 5])
def test_contamination_finds_items_with_edits_all_over(spark, every, copies):
    words = [f"w{k}" for k in range(40)]
    edited = [f"new{k}" if k % every == every - 1 else word for k, word in enumerate(words)]
    stretched = words[:20] + [f"put{k}" for k in range(15)] + words[20:]
    texts = [" ".join(["before", *own, "after"]) for own in (edited, words[:21], stretched, *[words] * copies)]
    benchmark = spark.createDataFrame([(0, " ".join(words))], "item_id long, text string")
    found = by_id(contamination.find_contamination(frame(spark, texts), benchmark))
    assert set(found) == set(range(3 + copies))
    n = 40 // every
    assert found[0].score == pytest.approx((40 - 1.5 * n + 0.5 * (40 % every == 0)) / 40)
    assert (found[1].first_word, found[1].end_word, found[2].score) == (1, 22, 25 / 40)


def test_contamination_equals_alignment_of_all_pairs(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(60)]
    items = [[rng.choice(vocabulary) for _ in range(rng.choice([4, 9, 25]))] for _ in range(25)]
    texts = [[rng.choice(vocabulary) for _ in range(80)] for _ in range(10)]
    for item in items * 3:
        own = []
        for word in item:
            own += rng.choices([[word], ["other"], [], [word, "more"]], [8, 1, 1, 1])[0]
        texts.append(rng.choices(vocabulary, k=20) + own + rng.choices(vocabulary, k=20))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            score = align(np.array(item), np.array(text)).score / len(item)
            if score >= 0.5:
                expected[d, i] = score
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contamination.find_contamination(frame(spark, [" ".join(text) for text in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == pytest.approx(expected) and len(found) == len(expected) > 75


def test_items_of_one_or_two_words_are_found_but_drop_nothing(spark):
    benchmark = spark.createDataFrame([(0, "Forty-two"), (1, "Paris."), (2, "?!"), (3, None)], "item_id long, text string")
    docs = frame(spark, ["it is forty two, says one", "paris or Paris", "forty or two", None])
    found = {(r.doc_id, r.item_id): (r.score, r.first_word, r.end_word) for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found == {(0, 0): (1, 2, 4), (1, 1): (1, 0, 1)}
    assert contamination.drop_contaminated(docs, benchmark).count() == 4
    assert contamination.drop_contaminated(docs, benchmark, min_words=1).count() == 2


def test_licenses_report_spans(spark):
    texts = ["Some code.\nreleased under the MIT license, as is.", "All rights reserved", "all are reserved rights", None]
    found = licenses.scan_licenses(frame(spark, texts)).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [(0, "MIT", 1.0), (1, "all-rights-reserved", 1.0)]
    assert texts[0].encode()[found[0].start_byte:found[0].end_byte] == b"released under the MIT license"


def test_licenses_are_measured_against_their_whole_texts(spark):
    whole = dict(licenses.standard_templates())
    names = ["MIT-text", "ISC-text", "MPL-2.0-text", "GPL-2.0-text", "LGPL-2.1-text", "CC0-1.0-text", "AGPL-3.0-header"]
    first, later = whole["MIT-text"].split("\n\n")[:2]
    texts = [f"int x;\n{whole[name]}\nint y;" for name in names] + [first, f"{later}\n{'code ' * 50}\n{later}"]
    found = licenses.scan_licenses(frame(spark, texts)).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found if r.doc_id < len(names)] == [(i, name, 1.0) for i, name in enumerate(names)]
    parts = [r for r in found if r.doc_id >= len(names)]
    assert [(r.doc_id - len(names), r.license) for r in parts] == [(0, "MIT-text"), (1, "MIT-text"), (1, "MIT-text")]
    assert all(0.1 < r.coverage < 0.5 for r in parts)


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(6)
    texts = [prose(rng, 60) if i % 3 else " ".join(w + "%%" for w in prose(rng, 30).split()) + " horrid vile" for i in range(400)]
    docs = frame(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") < 300
    good = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels, learn)))
    toxic = by_id(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, learn)))
    assert all((good[i].score >= 0.3) == (i % 3 > 0) for i in range(300, 400))
    assert all((toxic[i].score >= 0.7) == (i % 3 == 0) for i in range(300, 400))
    assert quality.fit_quality(docs, labels.limit(0), learn) is None


def test_quality_is_fitted_without_copies_of_all_ngrams():
    rng = np.random.default_rng(12)
    texts = [np.unique(rng.integers(32 + i % 2 * 1000, quality.BUCKETS, 25_000, dtype=np.int32)) for i in range(400)]
    tracemalloc.start()
    try:
        quality.fit_support_vectors(texts, np.arange(400) % 2, passes=1)
        assert tracemalloc.get_traced_memory()[1] < sum(own.nbytes for own in texts)
    finally:
        tracemalloc.stop()


def test_toxicity_learns_from_every_labelled_document(spark):
    """Each marking word stands in so few documents that one part of them lacks most of them."""
    rng = random.Random(11)
    marks = ["".join(rng.choice("bcdfgklmnprtvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(30)]
    texts = [prose(rng, 20) + (" " + marks[i // 2 % 30] if i % 2 else "") + " " + prose(rng, 20) for i in range(1600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1600)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 1200, part_documents=300)
    found = by_id(toxicity.score_toxicity(docs.where("doc_id >= 1200"), model))
    assert sum((found[i].score >= 0.7) == (i % 2 == 1) for i in range(1200, 1600)) >= 395


def test_texts_are_not_shuffled_to_find_their_labels(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    docs = frame(spark, ["some text"] * 50).select("doc_id", "text")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)], "doc_id long, label int")
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        found = [join_labels(docs, labels, 20, max_bytes) for max_bytes in (10_000, 100)]
        assert ["SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString() for df in found] == [False, True]
        for df in found:
            assert sorted(map(tuple, df.collect())) == [(i, "some text", i % 2) for i in range(0, 50, 3)]
    finally:
        spark.conf.set(threshold, before)


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + [prose(rng, 40, ["a", "b", "c#", "d"]) + "\n" + "x y z\n" * rng.randint(0, 3) for _ in range(60)]
    found = by_id(quality_rules.text_measures(frame(spark, texts)))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_are_certified_by_exact_binomial_bounds(spark):
    from math import comb

    for x, n in ((0, 50), (3, 400), (20, 900)):
        exact = sum(comb(n, k) * 0.03 ** k * 0.97 ** (n - k) for k in range(x + 1))
        value = spark.range(1).select(quality_rules.binomial_at_most(F.lit(x).cast("long"), F.lit(n).cast("long"), F.lit(0.03)).alias("p")).first().p
        assert value == pytest.approx(exact, rel=1e-9)


def test_urls_follow_the_longest_rule(spark):
    addresses = [None, "no host", "http://A.Example.ORG/es/1?q", "https://example.org/en/12", "x://example.org/en/2#t",
                 "http://shop.com/de/", "http://notorg/", "http://org", "http://b.net/x"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [rows[i].rule for i in range(9)] == [None, None, "example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, None]
    assert [rows[i].verdict for i in (2, 3, 4, 5)] == ["block", "block", "allow", "block"]
    assert (rows[2].host, rows[2].path) == ("a.example.org", "/es/1") and (rows[0].host, rows[0].path) == ("", "")


def test_spelling_of_urls_counts_their_queries(spark):
    addresses = [f"http://{host}.org/page?{word}={i}" for i in range(50) for host, word in (("a", "recipe"), ("b", "casino"))]
    pages = spark.createDataFrame(list(enumerate([*addresses, "http://c.net/page?recipe=7", "http://c.net/page?casino=7"])),
                                  "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, {"a.org/": "allow", "b.org/": "block"}).collect()}
    assert rows[100].path == rows[101].path == "/page" and rows[100].spelling > 0 > rows[101].spelling


def test_spelling_gains_equal_plain_counts(spark):
    known = {"a.org/x?y=1": True, "a.org/xy": True, "b.org/x": False, "": False, "c.net/\u00e9": None}
    rows = spark.createDataFrame(list(known.items()) * 2, "address string, accepted boolean")
    gains = urls.spelling_gains(urls.spelling_counts(rows))

    def share(end, kind):
        if not end:
            return 1 / 256
        padded = [b"\2" * 5 + address.encode() + b"\3" for address, accepted in known.items() if accepted is kind]
        after = [text[k - len(end) + 1:k + 1] for text in padded for k in range(5, len(text))]
        return ((2 * after.count(end) + 2 * share(end[1:], kind))
                / (2 * sum(x[:-1] == end[:-1] for x in after) + 2))

    for sent in (10_000, 0):
        found = urls.spelling_scores(rows, gains, max_sent=sent).collect()
        assert len(found) == 10
        for row in found:
            text = b"\2" * 5 + row.address.encode() + b"\3"
            each = [np.log(share(text[k - 5:k + 1], True) / share(text[k - 5:k + 1], False)) for k in range(5, len(text))]
            assert row.spelling == pytest.approx(np.mean(each))


def test_operators_take_empty_tables(spark):
    docs = frame(spark, ODD_TEXTS).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_dedup.drop_repeated_lines(docs).isEmpty()
    assert jaccard_join.keep_one_of_each_group(docs).isEmpty()
    assert quality_rules.apply_quality_rules(docs, labels).isEmpty()
    assert quality.keep_good_texts(docs, None).isEmpty()
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
