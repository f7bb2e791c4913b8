"""Linked tokens of two tokenizers against a plain comparison of where their tokens end."""

import os
import random
from collections import Counter, defaultdict

from clickwide.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, align_tokenizers
from clickwide.llm.vocabulary import read_vocabulary, vocabulary_path
from clickwide.session import checkpoint_root

PATHS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
# Made-up strings that tokenizers treat in a special way.
STRINGS = ["thé", "in", " ", "  ", "\n", "<|endoftext|>", "<s>", "<0x41>", "▁", "日本", "😀", "'s", "12", "!", "\t", " ", "̀", "ﬁ", " the"]


def plain(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=PATHS[1])
    tokens = ByteLevelTokenizer(read_vocabulary(PATHS[0])).tokens, PieceTokenizer(read_vocabulary(PATHS[1])).tokens
    found, linked = {}, Counter()
    for i, text in rows:
        ids = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(t[k] for k in own) != b" " + (text or "").encode() for t, own in zip(tokens, ids)):
            ids = [], []
        ends = [{sum(len(t[x]) for x in own[:k + 1]): k for k in range(len(own))} for t, own in zip(tokens, ids)]
        both = [(ends[0][end], ends[1][end]) for end in sorted(ends[0].keys() & ends[1].keys())]
        groups = [(ids[0][a + 1:b + 1], ids[1][c + 1:d + 1]) for (a, c), (b, d) in zip([(-1, -1), *both], both)]
        links = [(ids[0][a], ids[1][b]) for a, b in both]
        linked.update(links)
        found[i] = ids, links, ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    best = defaultdict(int)
    for (_, b), n in linked.items():
        best[b] = max(best[b], n)
    return {(i, len(ids[0]), len(ids[1]), len(links), len(links), sum(linked[x] == best[x[1]] for x in links),
             sum(linked[x] for x in links), groups) for i, (ids, links, groups) in found.items()}


def test_links_equal_those_of_a_plain_comparison(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(STRINGS, k=rng.randint(0, 9))) for _ in range(400)] + [None, "", " ", "x" * 5000, "same text", "same text"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, text, "kept out") for i, text in rows], "doc_id long, text string, links string")
    found = align_tokenizers(docs, *PATHS)
    assert {tuple(row) for row in found.collect()} == plain(rows)
    digests = {row.doc_id: row.groups for row in align_tokenizers(docs, *PATHS, digest=True).collect()}
    assert digests[len(texts) - 5] == "" and len(digests[len(texts) - 1]) == 64


def test_no_documents_and_repeated_ones(spark):
    docs = spark.createDataFrame([(1, "one and one"), (1, "one and one"), (2, None)], "doc_id long, text string")
    assert align_tokenizers(docs.limit(0), *PATHS).count() == 0
    rows = sorted(map(tuple, align_tokenizers(docs, *PATHS).collect()))
    assert rows[0] == rows[1] and rows[0][6] == 2 * (2 + 2 + 1) and rows[2] == (2, 0, 0, 0, 0, 0, 0, "")


def test_links_are_kept_as_four_bytes_each(spark):
    docs = spark.createDataFrame([(i, f"numbered text {i}") for i in range(50)], "doc_id long, text string")
    align_tokenizers(docs, *PATHS)
    runs = os.path.join(checkpoint_root(spark), "runs", "token_alignment", "*", "aligned")
    kept = spark.read.parquet(runs).where("n_groups > 0").selectExpr("octet_length(links) = 4 * n_groups AS small").distinct().collect()
    assert [row.small for row in kept] == [True]
