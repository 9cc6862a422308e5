"""Judging URLs by given rules and by rules mined from labelled URLs.

A given rule names a host and the start of a path and holds for subdomains
too; the most specific one that fits decides.  Other URLs are judged by
association rules: frequent combinations of URL tokens are mined from labelled
URLs with FP-growth, and combinations that go with blocked URLs often enough
block a URL that has all their tokens.  Rules are found through an inverted
index from their rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.storage import stored

BLOCKED = "blocked"


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the next ``/ ? #``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels, the words of hyphenated ones, the path's folders."""

    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.concat(F.lit(kind), x))

    labels = F.split(host, r"\.")
    words = F.flatten(F.transform(F.filter(labels, lambda x: x.contains("-")), lambda x: F.split(x, "-")))
    folders = F.regexp_extract_all(path, F.lit(r"/([^/]+)(?=/)"), 1)
    return F.array_distinct(F.concat(named("host:", labels), named("word:", words), named("path:", folders)))


def matching(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``rows`` beside every rule whose tokens it all has.

    The rules' anchors are the inverted index: a rule is looked at only for
    rows that have its rarest token.
    """
    candidates = rows.withColumn("anchor", F.explode("tokens")).join(
        rules.withColumnRenamed("tokens", "rule_tokens"), "anchor"
    )
    return candidates.where(F.size(F.array_except("rule_tokens", "tokens")) == 0)


def token_classes(single: DataFrame, least: float) -> DataFrame:
    """``token, chosen``: tokens that occur in exactly the same URLs, with the first of them by name.

    ``single`` has a row per URL and token (``url_id, token``).  Tokens of fewer
    than ``least`` URLs are left out.
    """
    tokens = single.groupBy("token").agg(
        F.count(F.lit(1)).alias("urls"), F.bit_xor(F.xxhash64("url_id")).alias("which")
    ).where(F.col("urls") >= least)
    first = tokens.groupBy("urls", "which").agg(F.min("token").alias("chosen"))
    return tokens.join(first, ["urls", "which"]).select("token", "chosen")


def mine_rules(
    labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8, min_urls: int = 3
) -> DataFrame:
    """Token combinations that mark blocked URLs: ``tokens, anchor, confidence``.

    ``labelled`` has ``url`` and a boolean ``blocked``; rows with a null in
    either teach nothing.  A combination must occur, blocked, in ``min_support``
    of the labelled URLs, and in ``min_urls`` at least, and be blocked in ``min_confidence`` of its URLs.  A
    rule that only adds tokens to another is left out.
    """
    url = F.col("url")
    rows = stored(
        labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
            url_tokens(url_host(url), url_path(url)).alias("tokens"), "blocked"
        ),
        "labelled-urls",
    )
    single = rows.withColumn("url_id", F.monotonically_increasing_id())
    single = stored(single.select("url_id", "blocked", F.explode("tokens").alias("token")), "url-tokens")
    least = max(min_support * rows.count(), min_urls)
    # Folders of one long path say the same; combining them with each other would never end.
    classes = stored(token_classes(single, least), "token-classes")
    frequent = single.join(classes.where("token = chosen"), "token").groupBy("url_id").agg(
        F.first("blocked").alias("blocked"), F.collect_list("token").alias("tokens")
    )
    baskets = stored(frequent.select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items")
    ), "frequent-tokens")
    support = min(1.0, least / max(baskets.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
    # What holds for the chosen token holds for each one that it stands for.
    rules = rules.select("antecedent", "confidence", F.explode("antecedent").alias("chosen")).join(classes, "chosen").select(
        F.array_sort(F.array_append(F.array_remove("antecedent", F.col("chosen")), F.col("token"))).alias("tokens"), "confidence"
    )
    counts = rows.select(F.explode("tokens").alias("anchor")).groupBy("anchor").count()
    rarest = (
        rules.withColumn("anchor", F.explode("tokens")).join(counts, "anchor")
        .groupBy("tokens").agg(F.min_by("anchor", F.struct("count", "anchor")).alias("anchor"), F.max("confidence").alias("confidence"))
    )
    rarest = stored(rarest, "url-rules")
    longer = matching(rarest.select("tokens"), rarest).where(F.size("tokens") > F.size("rule_tokens"))
    return rarest.join(longer.select("tokens"), "tokens", "left_anti")


def judge_urls(pages: DataFrame, given: dict[str, str], mined: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``given`` maps rules to verdicts; the longest that fits decides and is
    named in ``rule``.  Without one, a URL that any mined rule fits is blocked.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Columns of these names are replaced.
    """
    url = F.col("url")
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    judged = judged.withColumn("rule", given_rule(F.col("host"), F.col("path"), given))
    # Tokens of a URL hold all that the mined rules look at, so each set is judged once.
    judged = judged.withColumn("__tokens", url_tokens(F.col("host"), F.col("path")))
    open_sets = judged.where("rule IS NULL").select(F.col("__tokens").alias("tokens")).distinct()
    blocked = matching(open_sets, mined).select(F.col("tokens").alias("__tokens")).distinct()
    judged = judged.join(blocked.withColumn("__blocked", F.lit(True)), "__tokens", "left")
    known = F.create_map(*[F.lit(x) for pair in given.items() for x in pair]) if given else None
    verdict = F.when(F.col("__blocked"), "block").otherwise("allow")
    if known is not None:
        verdict = F.coalesce(known[F.col("rule")], verdict)
    return judged.withColumn("verdict", verdict).drop("__tokens", "__blocked")
