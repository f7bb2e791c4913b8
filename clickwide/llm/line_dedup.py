"""Remove lines that an earlier line of the corpus repeats, exactly or up to a few edits.

Equal lines meet by hash. Longer ones are then compared word by word, shorter ones by
characters, and may differ by more edits the longer they are. With at most k edits between two
lines, one of k + 1 segments of the shorter one stands unchanged in the other, near its old
place: segments are joined with the parts of lines of similar length that could be their
copies, and the pairs found are verified by their edit distance. Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwide.session import run_folder

#: Shorter lines repeat only if they are equal, and may be headings.
MIN_CHARS = 20
#: Lines of so many words or more are compared by words, shorter ones by characters.
MIN_WORDS = 12
#: Word edits allowed, and the shortest line in words that may have them.
WORD_EDITS = {1: MIN_WORDS, 2: 80, 3: 240}


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, key, key2) of every line that is not blank, without the
    white space around it."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    return (lines.select("doc_id", "line_no", F.btrim("raw", F.lit(" \t\r")).alias("line"))
            .where(F.length("line") > 0)
            .withColumn("key", F.xxhash64("line")).withColumn("key2", F.xxhash64(F.lit(1), "line")))


def symbols(line: Column) -> Column:
    """What a line is compared by: 15-bit hashes of its words, or of its characters if it has
    few; null for the shortest lines."""
    def coded(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.xxhash64(part).bitwiseAND(F.lit(0x7FFF)).cast("short"))

    words = F.split(line, " ")
    return F.when(F.size(words) >= MIN_WORDS, coded(words)).when(F.length(line) >= MIN_CHARS, coded(F.split(line, "")))


def edits_allowed(size: Column, by_word: Column) -> Column:
    """Edits that a line of ``size`` symbols may have; null if only equal lines repeat it."""
    of_words = F.when(size < MIN_WORDS, None)
    for (edits, _), (_, longer) in zip(WORD_EDITS.items(), list(WORD_EDITS.items())[1:]):
        of_words = of_words.when(size < longer, edits)
    return F.when(by_word, of_words.otherwise(max(WORD_EDITS))).when(size >= MIN_CHARS, 1)


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start, size) of the segments of a line, the longer ones last."""
    size, more = F.floor(length / (edits + 1)).cast("int"), length % (edits + 1)
    return [(1 + k * size + F.greatest(F.lit(0), more - (edits + 1 - k)), size + F.when(k >= edits + 1 - more, 1).otherwise(0))
            for k in range(edits + 1)]


def shared_parts(line: Column, by_word: Column) -> Column:
    """Hashes of the parts by which a line meets its copies: its own segments, and all parts
    that can be a segment of a line as long or up to the allowed edits shorter. For a segment
    with k others before it, edits before and after it move it by no more than k and the rest allow."""
    groups = []
    for edits in WORD_EDITS:
        for shorter in range(edits + 1):
            length = F.size(line) - shorter
            parts = [F.xxhash64(by_word, length, F.lit(k), F.slice(line, start + move, size))
                     for k, (start, size) in enumerate(_segments(length, edits))
                     for move in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1)]
            groups.append(F.when(edits_allowed(length, by_word) == edits, F.array(*parts)))
    return F.array_distinct(F.flatten(F.array_compact(F.array(*groups))))


def symbol_distance(left: Column, right: Column, edits: int) -> Column:
    """The edit distance of two arrays, or null if it is over ``edits``.

    One number for each count of edits has a bit for every diagonal of the band around the
    main one: whether the beginnings of the lines that end there are that close. A
    symbol of ``right`` moves all diagonals on at once.
    """
    every = (1 << (2 * edits + 1)) - 1
    start = F.struct(*(F.lit(((1 << (k + 1)) - 1) << edits & every).alias(f"r{k}") for k in range(edits + 1)))

    def equal(x, y, j):
        """The diagonals on which character j of ``right`` has its equal in ``left``."""
        return sum((
            F.when((j + (b - edits) >= 1) & (F.get(x, j + (b - edits - 1)) == F.get(y, j - 1)), 1 << b).otherwise(0)
            for b in range(1, 2 * edits + 1)), F.when((j > edits) & (F.get(x, j - (edits + 1)) == F.get(y, j - 1)), 1).otherwise(0))

    def advance(state, same):
        rows, below = [], None
        for k in range(edits + 1):
            row = state[f"r{k}"].bitwiseAND(same)
            if k:
                old = state[f"r{k - 1}"]
                row = row.bitwiseOR(old).bitwiseOR(F.shiftright(old, 1)).bitwiseOR(F.shiftleft(below, 1)).bitwiseAND(F.lit(every))
            rows.append(row.alias(f"r{k}"))
            below = row
        return F.struct(*rows)

    last = F.call_function("shiftleft", F.lit(1), (F.size(left) - F.size(right) + edits).cast("int"))

    def distance(state):
        return F.coalesce(*(F.when(state[f"r{k}"].bitwiseAND(last) != 0, k) for k in range(edits + 1)))

    def compare(both):  # a variable of its own, so that the lines are worked out once
        return F.aggregate(F.transform(F.sequence(F.lit(1), F.size(both["y"])), lambda j: equal(both["x"], both["y"], j)),
                           start, advance, distance)

    both = F.struct(left.alias("x"), right.alias("y"))
    return F.when(F.abs(F.size(left) - F.size(right)) <= edits, F.when(F.size(right) == 0, F.size(left)).otherwise(
        F.get(F.transform(F.array(both), compare), F.lit(0))))


def banded_distance(left: Column, right: Column, edits: int) -> Column:
    """The edit distance of two strings, or null if it is over ``edits``."""
    return symbol_distance(*(F.when(F.length(line) == 0, F.array().cast("array<string>")).otherwise(F.split(line, ""))
                             for line in (left, right)), edits)


def parity_sketch(line: Column) -> Column:
    """64 bits, of which each symbol turns one over. An edit changes two bits at most."""
    return F.aggregate(line, F.lit(0).cast("long"), lambda bits, symbol: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), symbol.bitwiseAND(F.lit(63).cast("short")).cast("int"))))


def _near(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(key) of the later line of each pair (x, y) that differs by no more edits than allowed."""
    columns = ("key", "first", "by_word", "symbols")
    sides = [lines.select(*(F.col(name).alias(f"{side}_{name}") for name in columns)) for side in "xy"]
    both = pairs.join(sides[0], F.col("x") == F.col("x_key")).join(sides[1], F.col("y") == F.col("y_key"))
    x, y = F.col("x_symbols"), F.col("y_symbols")
    allowed = edits_allowed(F.least(F.size(x), F.size(y)), F.col("x_by_word"))
    distance = F.coalesce(*(F.when(allowed == edits, symbol_distance(x, y, edits)) for edits in WORD_EDITS))
    return (both.where("x_by_word = y_by_word").where(distance.isNotNull())
            .select(F.when(F.col("x_first") > F.col("y_first"), F.col("x")).otherwise(F.col("y")).alias("key")).distinct())


def _edited_lines(different: DataFrame, folder: str) -> DataFrame:
    """(key) of lines that differ from an earlier one by a few edits."""
    spark = different.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    parts = different.select("key", F.explode("parts").alias("part"))
    common = parts.groupBy("part").agg(F.count("*").alias("lines")).where("lines > 1").select("part")
    met = stored(parts.join(common, "part"), "met")
    lines = stored(different.drop("parts").join(met.select("key").distinct(), "key").withColumn("sketch", parity_sketch(F.col("symbols"))), "lines")
    allowed = edits_allowed(F.size("symbols"), F.col("by_word")).alias("allowed")
    met = stored(met.join(lines.select("key", "first", "copies", "sketch", allowed), "key"), "met_lines")
    # First every line is compared with the one of most copies under each part, which most edited lines come from.
    usual = met.groupBy("part").agg(F.max(F.struct("copies", "key")).alias("usual"))
    near_usual = stored(_near(met.join(usual, "part").select(F.col("key").alias("x"), F.col("usual.key").alias("y"))
                              .where("x <> y").distinct(), lines), "near_usual")
    # Only lines that this leaves open are compared with all earlier ones.
    x = met.join(near_usual, "key", "left_anti").alias("x")
    close = F.bit_count(F.col("x.sketch").bitwiseXOR(F.col("y.sketch"))) <= 2 * F.least("x.allowed", "y.allowed")
    pairs = x.join(met.alias("y"), (F.col("x.part") == F.col("y.part")) & (F.col("y.first") < F.col("x.first")) & close).select(
        F.col("x.key").alias("x"), F.col("y.key").alias("y")).distinct()
    return near_usual.union(_near(pairs, lines)).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of whole texts that repeat an earlier one: (doc_id, line_no).

    Lines come in order of doc_id, then place. A line repeats an earlier one if they are
    equal but for white space around them, or differ by a few edits: words put in, left out
    or replaced, as many as ``WORD_EDITS`` allows for the shorter line, if both have
    ``MIN_WORDS`` words, or one character if both have fewer and ``MIN_CHARS`` characters.
    Words are compared by a 15-bit hash. Blank lines don't count, null and empty texts have no
    lines, and rows that share a doc_id count as one.
    """
    folder = run_folder(docs.sparkSession, "line_dedup")
    lines = document_lines(docs)
    keys = ["key", "key2"]
    coded = lines.select(*keys, "doc_id", "line_no", symbols(F.col("line")).alias("symbols"),
                         (F.size(F.split("line", " ")) >= MIN_WORDS).alias("by_word"))
    (coded.groupBy(*keys).agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"), F.first("by_word").alias("by_word"),
                              F.first("symbols").alias("symbols"))
     .withColumn("parts", F.when(F.col("symbols").isNotNull(), shared_parts(F.col("symbols"), F.col("by_word"))))
     .write.parquet(os.path.join(folder, "different")))
    different = docs.sparkSession.read.parquet(os.path.join(folder, "different"))
    edited = _edited_lines(different, folder).withColumn("edited", F.lit(True))
    repeats = different.select(*keys, "first", "copies").join(edited, "key", "left").where("copies > 1 OR edited").drop("copies")
    return (lines.select("doc_id", "line_no", *keys).join(repeats, keys)
            .where(F.col("edited").isNotNull() | (F.struct("doc_id", "line_no") != F.col("first")))
            .select("doc_id", "line_no").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, their texts without the lines of ``repeated_lines``.

    A line of under ``MIN_CHARS`` characters may be a heading: it stays if the next line
    that is not blank is no repeated one.
    A document that had text and has nothing but white space left goes. Texts without
    repeated lines, null and empty ones stay as they are.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("gone"))
    lines = F.split("docs.text", "\n")
    repeated = F.col("repeats.gone")

    def goes(line, k):
        """Whether a line is too long for a heading, or only blank ones part it from the next repeated one or the end."""
        until = F.coalesce(F.get(repeated, k + 1), F.size(lines))
        between = F.array_join(F.slice(lines, line + 2, until - line - 1), "")
        return (F.length(F.btrim(F.get(lines, line), F.lit(" \t\r"))) >= MIN_CHARS) | (F.btrim(between, F.lit(" \t\r")) == "")

    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.filter(repeated, goes))
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("repeats.gone").isNull(), F.col("docs.text")).otherwise(rest)
    joined = docs.alias("docs").join(gone.alias("repeats"), F.col("docs.doc_id") == F.col("repeats.doc_id"), "left")
    return joined.where(F.col("repeats.gone").isNull() | rest.rlike(r"\S")).select(
        *(text.alias("text") if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns))
