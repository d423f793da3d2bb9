"""Allow or block web addresses by rules and, where none fits, by their spelling.

Addresses that rules allow and block are examples for two character models.
Each predicts a character from up to five before it; a longer context counts
the more, the more often it was seen. An address is allowed if its characters
are likelier, on average, under the model of allowed ones than a threshold
that errs equally often on both kinds of examples. The threshold is set with
models that did not learn from the examples they score. Everything here is
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"
START, DIGIT = "^", "0"
# So many characters before each one are its context.
CONTEXT = 5
# One in so many examples is held back to set the threshold, which needs so many of each kind.
HELD_SHARE = 5
LEAST_HELD = 20


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", False), Rule("example.net", "/en/", True), Rule("example.com", "/de/", False), Rule("org", "/fr/", True))


def split_address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, LETTERS.upper(), LETTERS), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...], value) -> Column:
    """``value`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def spelling(url: Column) -> Column:
    """What the models read: the lower-case address without its scheme, letters decoded, each number as one digit."""
    text = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")
    return F.regexp_replace(F.lower(F.coalesce(F.try_url_decode(text), text)), r"[0-9]+", DIGIT)


def runs(text: Column) -> Column:
    """Each character of a text that is not empty, with its context before it."""
    padded = F.concat(F.lit(START * CONTEXT), text)
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(padded, i, F.lit(CONTEXT + 1)))


def score_runs(seen: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each run's last character, allowed against blocked.

    ``seen`` has run, n_allow and n_block, one row per run. Each model mixes
    in the shorter context's estimate by the number of different characters
    that follow the longer one; a context it never saw leaves the shorter
    one's estimate. The tables grow with the variety of the addresses.
    """
    tables = [seen]
    for length in range(CONTEXT, 0, -1):
        tables.append(tables[-1].groupBy(F.substring("run", 2, length).alias("run")).agg(F.sum("n_allow").alias("n_allow"), F.sum("n_block").alias("n_block")))
    known = None
    for length, table in enumerate(reversed(tables)):
        within = W.partitionBy("context")
        rows = table.withColumn("context", F.substring("run", 1, length))
        measures = [x for name in ("n_allow", "n_block") for x in (F.sum(name).over(within).alias(f"{name}_total"), F.count_if(F.col(name) > 0).over(within).alias(f"{name}_kinds"))]
        rows = rows.select("run", "n_allow", "n_block", *measures, (1 / (F.count("*").over(within) + 1)).alias("even"))
        if known is not None:
            rows = rows.withColumn("shorter", F.substring("run", 2, length)).join(known, "shorter")
        estimates = []
        for name in ("n_allow", "n_block"):
            before, total, kinds = F.col("even" if known is None else f"{name}_before"), F.col(f"{name}_total"), F.col(f"{name}_kinds")
            estimates.append(F.when(total > 0, (F.col(name) + kinds * before) / (total + kinds)).otherwise(before).alias(f"{name}_before"))
        known = rows.select(F.col("run").alias("shorter"), *estimates)
    return known.select(F.col("shorter").alias("run"), (F.log("n_allow_before") - F.log("n_block_before")).alias("ratio"))


def score_spellings(read: DataFrame, seen: DataFrame) -> DataFrame:
    """Average ratio of each spelling's runs; ``read`` has one row per run, ``seen`` is what the models learn from."""
    return read.join(score_runs(seen), "run").groupBy("spelling", "allowed").agg(
        F.round(F.avg("ratio"), 9).alias("score"), F.sum("pages").alias("chars"))


def equal_error_threshold(held: DataFrame) -> float:
    """Score between the two kinds of held-back examples, equally many spreads from both; 0 if one kind has too few."""
    examples = held.groupBy("allowed").agg((F.sum(F.col("score") * F.col("chars")) / F.sum("chars")).alias("mean"),
                                           F.stddev_pop("score").alias("spread"), F.count("*").alias("spellings")).collect()
    if len(examples) < 2 or min(r.spellings for r in examples) < LEAST_HELD:
        return 0.0
    (a, b), spread = examples, sum(r.spread for r in examples)
    return (a["mean"] * b.spread + b["mean"] * a.spread) / spread if spread else (a["mean"] + b["mean"]) / 2


def judge_addresses(pages: DataFrame, key: str, url: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of every address.

    Columns: id, host, path, rule (null if none fits), score (null where an
    address has no characters) and verdict (allow or block). Without a rule,
    addresses are judged by their score, and those without characters are
    blocked. If the rules give too few examples of one kind, the threshold is
    0. Equal addresses get equal verdicts; other columns are ignored.
    """
    host, path = split_address(F.col(url))
    rows = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"), spelling(F.col(url)).alias("spelling"))
    rows = rows.select("*", matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.name).cast("string").alias("rule"),
                       matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.allow).cast("boolean").alias("allowed"))
    spellings = rows.filter("spelling <> ''").groupBy("spelling", "allowed").agg(F.count("*").alias("pages"))
    held = F.pmod(F.xxhash64("spelling"), F.lit(HELD_SHARE)) == 0
    read = spellings.select("*", held.alias("held"), F.explode(runs(F.col("spelling"))).alias("run"))
    times = lambda chosen: F.sum(F.when(chosen, F.col("pages")).otherwise(0))
    seen = read.groupBy("run").agg(times(F.col("allowed")).alias("n_allow"), times(~F.col("allowed")).alias("n_block"),
                                   times(F.col("allowed") & ~F.col("held")).alias("rest_allow"),
                                   times(~F.col("allowed") & ~F.col("held")).alias("rest_block")).checkpoint()
    rest = seen.select("run", F.col("rest_allow").alias("n_allow"), F.col("rest_block").alias("n_block"))
    threshold = equal_error_threshold(score_spellings(read.filter("held and allowed is not null"), rest))
    scores = score_spellings(read, seen.select("run", "n_allow", "n_block"))
    judged = rows.join(scores.groupBy("spelling").agg(F.first("score").alias("score")), "spelling", "left")
    allow = F.coalesce("allowed", F.col("score") >= threshold, F.lit(False))
    return judged.select("id", "host", "path", "rule", "score", F.when(allow, "allow").otherwise("block").alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "url").withColumnRenamed("id", "page_id")
