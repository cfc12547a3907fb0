"""URL filtering by rules and, where none fits, by character language models.

Rules name hosts and path beginnings.  The URLs that they allow and block train
two character models of up to two letters of context; a URL without a rule gets
the verdict of the model that explains it better.  Everything runs as Spark SQL
expressions within each row; only the trained table, whose size the alphabet
fixes, passes through the driver.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the models see of a URL: any digit is 0, any character not listed is _.
ALPHABET = "^_0./-abcdefghijklmnopqrstuvwxyz"
SYMBOLS = len(ALPHABET)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a text without ``://``."""
    place = F.instr(url, "://")
    rest = F.when(place > 0, F.substr(url, place + F.lit(3))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]], give: int) -> Column:
    """The pattern (``give`` 1) or the verdict (0) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule[1].partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule[give])).otherwise(found)
    return found


def symbol_codes(host: Column, path: Column) -> Column:
    """A URL as numbers of ALPHABET, after two start symbols."""
    plain = F.regexp_replace(F.translate(F.concat(host, path), _UPPER + "123456789", _LOWER + "0" * 9), "[^0./a-z-]", "_")
    return F.transform(F.split(F.concat(F.lit("^^"), plain), ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def trigrams(codes: Column) -> Column:
    """Each symbol together with the two before it, as one number."""
    n = F.size(codes) - 2
    parts = F.arrays_zip(*(F.slice(codes, start, n).alias(name) for start, name in ((1, "a"), (2, "b"), (3, "c"))))
    return F.transform(parts, lambda p: (p.a * SYMBOLS + p.b) * SYMBOLS + p.c)


def log_ratios(counts: dict[int, int]) -> list[float]:
    """The logarithm of each symbol's probability after each pair of symbols, by trigram.

    Each order of context backs off to the next shorter one, the more so the
    more different symbols followed it.
    """
    after, shorter = [Counter() for _ in range(3)], [Counter() for _ in range(3)]
    for gram, n in counts.items():
        for order in range(3):
            after[order][gram % SYMBOLS ** (order + 1)] += n
    different = [Counter(gram // SYMBOLS for gram in after[order]) for order in range(3)]
    for order in range(3):
        for gram, n in after[order].items():
            shorter[order][gram // SYMBOLS] += n

    def probability(gram: int, order: int) -> float:
        if order < 0:
            return 1 / SYMBOLS
        gram %= SYMBOLS ** (order + 1)
        context = gram // SYMBOLS
        new = different[order][context] + 1
        return (after[order][gram] + new * probability(gram, order - 1)) / (shorter[order][context] + new)

    return [math.log(probability(gram, 2)) for gram in range(SYMBOLS**3)]


def best_threshold(scored: DataFrame, steps: int = 100) -> float:
    """The score that parts allowed from blocked examples with the least sum of error rates."""
    bins = (scored.groupBy(F.greatest(F.lit(-5 * steps), F.least(F.lit(5 * steps), F.floor(F.col("score") * steps))).alias("bin"))
            .agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")).collect())
    good, bad = sum(b.good for b in bins), sum(b.bad for b in bins)
    if not good or not bad:
        return 0.0
    best, below_good, below_bad = (1.0, 0.0), 0, 0
    for b in sorted(bins):
        below_good, below_bad = below_good + b.good, below_bad + b.bad
        best = min(best, (below_good / good + 1 - below_bad / bad, (b.bin + 1) / steps))
    return best[1]


def judge(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page's URL.

    ``rules`` are pairs such as ``("block", "example.com/en/")``: a rule fits its
    host and all subdomains where the path starts with the rule's, and the
    longest one wins.  Without a rule the verdict is ``allow`` if the score, the
    mean log-ratio per symbol, reaches the calibrated threshold.  Null URLs and
    such without ``://`` have an empty host and path and score 0.  If the rules
    allow none or block none of the URLs, every URL without a rule is allowed.
    Repeated rows are judged alike; other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).select(
        id_col, "host", "path",
        *(matching_rule(F.col("host"), F.col("path"), rules, i).alias(n) for i, n in ((1, "rule"), (0, "ruled"))))
    codes = symbol_codes(F.col("host"), F.col("path"))
    ruled = urls.where(F.col("ruled").isNotNull()).select((F.col("ruled") == "allow").alias("allowed"), codes.alias("codes"))
    counted = ruled.select("allowed", F.explode(trigrams(F.col("codes"))).alias("gram")).groupBy("allowed", "gram").count().collect()
    good, bad = (log_ratios({c.gram: c["count"] for c in counted if c.allowed == side}) for side in (True, False))
    known = len({c.allowed for c in counted}) == 2
    model = F.split(F.lit(",".join(f"{g - b if known else 0:.5f}" for g, b in zip(good, bad))), ",").cast("array<double>")

    def mean_ratio(codes: Column) -> Column:
        grams = trigrams(codes)
        total = F.aggregate(grams, F.lit(0.0), lambda sum_, g: sum_ + F.get(model, g.cast("int")))
        return total / F.greatest(F.lit(1), F.size(codes) - 2)

    threshold = best_threshold(ruled.select("allowed", mean_ratio(F.col("codes")).alias("score")))
    scored = urls.withColumn("score", mean_ratio(codes))
    verdict = F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "score")
