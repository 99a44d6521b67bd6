"""Allow or block page addresses by rules and, where none fits, by a character model.

Addresses that a rule decides are the examples: two variable-order Markov models,
one of accepted and one of rejected addresses, give each character its probability after
the three before it.  An address's score is its mean log-likelihood ratio per character.
Everything runs in built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import ascii_lower, saved

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Longest run of characters that is counted: three of context and the one they predict.
ORDER = 4


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        """True for the host itself and its subdomains where the path starts with the rule's."""
        return ((F.concat(F.lit("."), "host").endswith("." + self.host)) & F.col("path").startswith(self.path))


def url_parts(pages: DataFrame) -> DataFrame:
    """Add host (lower-cased) and path; both are empty for a null address or one without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return (pages.withColumn("host", ascii_lower(F.regexp_extract(url, PARTS, 1)))
            .withColumn("path", F.regexp_extract(url, PARTS, 2)))


def spelled(host: Column, path: Column) -> Column:
    """Host and path over 32 symbols at most, so that the number of distinct runs is bounded:
    digits read as 0 and everything but letters, dots, slashes and hyphens as _."""
    plain = F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0")
    return F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(plain, "[^a-z0./-]", "_"), F.lit("$"))


def runs(addresses: DataFrame, *keep: str) -> DataFrame:
    """One row per character: ``run``, it and the three before it."""
    places = F.sequence(F.lit(1), F.length("spelled") - ORDER + 1)
    return (addresses.select(*keep, "spelled", F.explode(places).alias("_at"))
            .select(*keep, F.col("spelled").substr(F.col("_at"), F.lit(ORDER)).alias("run")))


def character_model(examples: DataFrame) -> DataFrame:
    """Log-likelihood ratio of the last character of each seen run of 1 to ``ORDER`` characters.

    ``examples`` has spelled and accepted (boolean).  Shorter contexts smooth the longer ones
    (Witten-Bell): a context lends weight to the shorter one in proportion to how many
    different characters followed it.
    """
    counts = (runs(examples, "accepted").groupBy("run")
              .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    counts = saved(counts)
    shorter, levels = None, []
    for order in range(1, ORDER + 1):
        level = (counts.groupBy(F.expr(f"right(run, {order})").alias("run"))
                 .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
                 .withColumn("context", F.expr(f"left(run, {order - 1})")))
        totals = level.groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_all") for c in ("yes", "no")], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("yes", "no")])
        level = level.join(totals, "context")
        if shorter is None:
            level = level.withColumn("yes_less", F.lit(1 / 32)).withColumn("no_less", F.lit(1 / 32))
        else:
            less = shorter.select(F.col("run").alias("tail"), F.col("yes_p").alias("yes_less"), F.col("no_p").alias("no_less"))
            level = level.join(less, F.expr(f"right(run, {order - 1})") == F.col("tail"))
        for c in ("yes", "no"):
            kinds = F.greatest(F.col(f"{c}_kinds"), F.lit(1))
            level = level.withColumn(f"{c}_p", (F.col(c) + kinds * F.col(f"{c}_less")) / (F.col(f"{c}_all") + kinds))
        shorter = saved(level.select("run", "yes_p", "no_p"))
        levels.append(shorter.select("run", F.log(F.col("yes_p") / F.col("no_p")).alias("ratio")))
    return reduce(DataFrame.union, levels)


def scored(addresses: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Mean ratio per character of each distinct ``key``, each character by its longest seen run.

    The model has fewer than 32 ** ORDER rows at any input size, so every task holds it.
    """
    characters = runs(addresses.select(key, "spelled"), key).groupBy(key, "run").agg(F.count("*").alias("times"))
    found = []
    for order in range(ORDER, 0, -1):
        part = F.broadcast(model.where(F.length("run") == order).select(F.col("run").alias("_run"), F.col("ratio").alias(f"_{order}")))
        characters = characters.join(part, F.expr(f"right(run, {order})") == F.col("_run"), "left").drop("_run")
        found.append(F.col(f"_{order}"))
    ratio = F.coalesce(*found, F.lit(0.0))
    return characters.groupBy(key).agg((F.sum(ratio * F.col("times")) / F.sum("times")).alias("score"))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add host, path, rule (the longest that fits, else null), score and verdict to ``pages``.

    A rule's verdict stands.  Without one, the address is allowed when its score reaches the
    threshold that lies equally many standard deviations from the accepted and the rejected
    examples.  Without examples of both kinds everything else is allowed.
    """
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    first = lambda value: F.coalesce(*[F.when(r.fits(), F.lit(value(r))) for r in by_length], F.lit(None).cast("string"))
    judged = (url_parts(pages).withColumn("rule", first(lambda r: r.host + r.path))
              .withColumn("_ruled", first(lambda r: r.verdict))
              .withColumn("_spelled", spelled(F.col("host"), F.col("path"))))
    addresses = judged.groupBy(F.col("_spelled").alias("spelled")).agg(F.max("_ruled").alias("ruled"))
    addresses = saved(addresses.withColumn("accepted", F.col("ruled") == "allow").drop("ruled"))
    examples = addresses.where(F.col("accepted").isNotNull())
    scores = saved(scored(addresses.withColumn("address", F.col("spelled")), character_model(examples), "address"))
    spread = {r["accepted"]: r for r in scores.join(examples, scores["address"] == examples["spelled"]).groupBy("accepted")
              .agg(F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("dev")).collect()}
    threshold = float("-inf")
    if len(spread) == 2:
        (yes, yes_dev), (no, no_dev) = ((spread[k]["mean"], spread[k]["dev"] + 1e-9) for k in (True, False))
        threshold = (yes * no_dev + no * yes_dev) / (yes_dev + no_dev)
    model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (judged.join(scores, F.col("_spelled") == F.col("address"), "left")
            .withColumn("verdict", F.coalesce("_ruled", model)).drop("_ruled", "_spelled", "address"))
