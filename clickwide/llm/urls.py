"""Judge URLs by rules, and the others by how they are spelt.

Two character models, of accepted and of rejected URLs, say how likely each is to spell a
URL. The difference of their log-likelihoods per character decides, at a cutoff set on
URLs that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickwide.llm.words import slices, text_bytes
from clickwide.session import checkpoint_root

#: Characters that the longest context holds.
LONGEST = 5
#: Weight of what shorter contexts say, in characters seen.
STRENGTH = 2.0
#: Most different strings whose scores are sent to every task, at 16 bytes each; more are
#: joined to the strings of the URLs.
MAX_SENT = 2_000_000
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z in lower
    case, and from there to the next ``?``, ``#`` or end. Both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.position(F.lit("://"), url) + 3))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def address(url: Column) -> Column:
    """The whole URL from its host on, which is in lower case; empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.position(F.lit("://"), url) + 3))
    return F.concat(host_and_path(url)[0], F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*(.*)", 1))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host is the URL's or a parent domain, and the URL's
    path starts with the rule's. Null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_codes(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character of every URL, the codes of the string that ends there, by length.

    Returns codes (context length, character), the URL of each character, and whether the
    character belongs to the URL rather than to the marks put before it.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise("\x02" * LONGEST, pc.fill_null(urls, ""), "\x03", ""))
    url = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.arange(len(data)) - offsets[:-1][url] >= LONGEST
    codes, wide = np.zeros((LONGEST + 1, len(data)), dtype=np.uint64), data.astype(np.uint64)
    codes[0] = wide
    for k in range(1, LONGEST + 1):
        codes[k, k:] = codes[k - 1, k:] | wide[:-k] << np.uint64(8 * k)
    return codes[:, inside], url[inside], inside


def spelling_counts(urls: DataFrame) -> DataFrame:
    """(length, code, accepted, rejected): every short string in ``urls`` (address, accepted),
    and how often URLs of either kind hold it. URLs whose ``accepted`` is null count for neither."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "address"):
            codes, url, _ = url_codes(batch["address"])
            accepted = batch["accepted"]
            kinds = [np.array(pc.fill_null(kind, False).to_pylist(), dtype=bool)[url] for kind in (accepted, pc.invert(accepted))]
            for k in range(LONGEST + 1):
                code, at = np.unique(codes[k], return_inverse=True)
                yield pa.record_batch([pa.array(np.full(len(code), k, dtype=np.int32)), pa.array(code.astype(np.int64)),
                                       *(pa.array(np.bincount(at[kind], minlength=len(code))) for kind in kinds)],
                                      names=["length", "code", "accepted", "rejected"])

    return (urls.select("address", "accepted").mapInArrow(run, "length int, code long, accepted long, rejected long")
            .groupBy("length", "code").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))


def spelling_gains(counts: DataFrame) -> DataFrame:
    """(code, gain) for every longest string: how much likelier its last character is after
    the others in accepted URLs than in rejected ones, as a difference of logarithms.

    A variable-order Markov model for each kind: the shares seen after a context are
    smoothed with those after the context that is one character shorter.
    """
    kinds = ("accepted", "rejected")
    context = F.shiftrightunsigned("code", 8)
    totals = counts.groupBy("length", context.alias("context")).agg(*(F.sum(kind).alias(f"{kind}_all") for kind in kinds))
    seen = counts.withColumn("context", context).join(totals, ["length", "context"])
    shorter = None
    for k in range(LONGEST + 1):
        own = seen.where(F.col("length") == k)
        if shorter is None:
            own = own.select("*", *(F.lit(1 / 256).alias(f"{kind}_before") for kind in kinds))
        else:
            own = own.withColumn("end", F.col("code").bitwiseAND(F.lit((1 << 8 * k) - 1))).join(shorter, "end")
        shares = {kind: (F.col(kind) + STRENGTH * F.col(f"{kind}_before")) / (F.col(f"{kind}_all") + STRENGTH) for kind in kinds}
        shorter = own.select(F.col("code").alias("end"), *(share.alias(f"{kind}_before") for kind, share in shares.items()))
    return shorter.select(F.col("end").alias("code"), (F.log("accepted_before") - F.log("rejected_before")).alias("gain"))


def spelling_scores(urls: DataFrame, gains: DataFrame, max_sent: int = MAX_SENT) -> DataFrame:
    """``urls`` with ``spelling``: per character, how much likelier the URL is as an accepted one.

    ``gains`` must hold every longest string of ``urls``.
    """
    if gains.count() > max_sent:
        return _joined_scores(urls, gains)
    rows = gains.orderBy("code").toPandas()
    shared = urls.sparkSession.sparkContext.broadcast((rows["code"].to_numpy(np.uint64), rows["gain"].to_numpy(float)))
    schema = StructType([*urls.schema.fields, StructField("spelling", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gain = shared.value
        for batch in slices(batches, "address"):
            codes, url, _ = url_codes(batch["address"])
            n = np.bincount(url, minlength=batch.num_rows)
            score = np.bincount(url, weights=gain[np.searchsorted(known, codes[LONGEST])], minlength=batch.num_rows) / n
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "spelling"])

    return urls.mapInArrow(run, schema)


def _joined_scores(urls: DataFrame, gains: DataFrame) -> DataFrame:
    """The same scores by joins: each different URL is taken apart once, under two hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "address"):
            codes, url, _ = url_codes(batch["address"])
            rows = pa.array(url)
            yield pa.record_batch([batch["h1"].take(rows), batch["h2"].take(rows), pa.array(codes[LONGEST].astype(np.int64))],
                                  names=["h1", "h2", "code"])

    hashes = {"h1": F.xxhash64("address"), "h2": F.xxhash64(F.lit(1), "address")}
    different = urls.select("address").distinct().withColumns(hashes)
    scores = (different.mapInArrow(run, "h1 long, h2 long, code long").join(gains, "code")
              .groupBy("h1", "h2").agg(F.avg("gain").alias("spelling")))
    return urls.withColumns(hashes).join(scores, ["h1", "h2"], "left").select(*urls.columns, "spelling")


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, false_blocks: float = 0.01) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the longest that fits, or null), verdict ('allow' or
    'block') and spelling. Where no rule fits, the models trained on the URLs that rules
    decide give the verdict, from host to query and fragment: the cutoff blocks ``false_blocks`` of the allowed URLs in a
    fifth of them kept back. A null URL has an empty host and path. If rules allow no URL or
    block none there is nothing to compare, and URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col("url"))
    found = (pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
             .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    decisions = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    kept_back = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    accepted = F.when(F.col("rule").isNotNull(), decisions[F.col("rule")] == "allow")
    checkpoint_root(pages.sparkSession)
    counts = spelling_counts(found.select("address", F.when(~kept_back, accepted).alias("accepted"))).checkpoint()
    scored = spelling_scores(found, spelling_gains(counts).checkpoint())
    learned = counts.agg(F.sum("accepted"), F.sum("rejected")).first()
    cutoff = None
    if all(learned):
        cutoff = scored.where(kept_back & accepted).agg(F.percentile_approx("spelling", false_blocks, 10_000)).first()[0]
    by_spelling = F.when(F.col("spelling") >= F.lit(cutoff if cutoff is not None else float("-inf")), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(decisions[F.col("rule")], by_spelling).alias("verdict"), "spelling")
