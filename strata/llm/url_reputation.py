"""Filter urls by rules and by the reputation of their hosts.

A host's reputation is the share of good pages that can be expected from it. Few
labelled pages say little, so each host is drawn towards its registered domain,
each domain towards its suffix, and each suffix towards all pages. How strongly
follows from how much the groups of a level differ (beta-binomial priors, fitted
by moments). A host is blocked only if even the upper bound of its share is low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: (host/path prefix, verdict); the longest that fits a url decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Block hosts whose share of good pages lies below this, at ``CERTAINTY`` standard deviations above its mean.
LEAST_GOOD, CERTAINTY = 0.5, 1.645
#: Names that registries use in front of a country's code, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.col(url), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of ``host``."""
    labels = F.split("host", r"\.")
    last, before = F.get(labels, F.size(labels) - 1), F.get(labels, F.size(labels) - 2)
    two = F.coalesce((F.length(last) == 2) & before.isin(*SECOND_LEVEL), F.lit(False))

    def ending(n: int) -> Column:
        return F.when(two, F.substring_index("host", ".", -(n + 1))).otherwise(F.substring_index("host", ".", -n))

    return hosts.withColumns({"suffix": ending(1), "domain": ending(2)})


def _strength(groups: DataFrame) -> float:
    """How many pages a level's prior is worth: few if the groups' shares differ by more than chance, else many."""
    total = groups.agg(F.sum("good"), F.sum("pages"), F.count(F.lit(1)), F.sum(F.col("pages") ** 2)).first()
    good, pages, n, squares = (float(x or 0) for x in total)
    if n < 2 or not 0 < good < pages:
        return 10.0
    mean = good / pages
    spread = groups.agg(F.sum(F.col("pages") * (F.col("good") / F.col("pages") - mean) ** 2)).first()[0]
    chance = mean * (1 - mean)
    between = (spread - (n - 1) * chance) / (pages - squares / pages)
    return min(1000.0, max(1.0, chance / between - 1)) if between > 0 else 1000.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Expected share of good pages for each distinct ``host``, and its upper bound.

    ``outcomes`` holds one row per labelled page: ``host`` and ``good`` (0 or 1). Hosts without any get
    what their domain, suffix or all pages suggest; without any outcome at all everything is unknown (0.5).
    """
    known = _levels(outcomes.dropna().groupBy("host").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("pages")))
    known = staged(known, "host-outcomes")
    good, pages = known.agg(F.sum("good"), F.sum("pages")).first()
    prior = F.lit(good / pages if pages else 0.5)
    rated = _levels(hosts)
    for level in ("suffix", "domain", "host"):
        groups = known.groupBy(level).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        weight = _strength(groups)
        rated = rated.join(groups, level, "left").fillna(0, ["good", "pages"])
        rated = rated.withColumn("prior", (F.col("good") + weight * prior) / (F.col("pages") + weight))
        rated = rated.withColumn("worth", F.col("pages") + weight).drop("good", "pages")
        prior = F.col("prior")
    deviation = F.sqrt(prior * (1 - prior) / (F.col("worth") + 1))
    return rated.select("host", prior.alias("good_share"), F.least(F.lit(1.0), prior + CERTAINTY * deviation).alias("good_share_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict`` for every url.

    A null url and one without ``://`` have an empty host and path, fit no rule and are judged as an
    unknown host. ``outcomes`` is as for ``host_reputation``.
    """
    parsed = pages.select(F.col(key).alias(key), url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(parsed.select("host").distinct(), outcomes)
    judged = parsed.withColumn("found", matching_rule(rules)).join(reputation, "host", "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("good_share_bound") < LEAST_GOOD, "block").otherwise("allow"))
    return judged.select(key, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "good_share")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the urls of all ``pages``.

    The first number in a url's path is the id of the document that the page shows. The page is good
    if ``labels`` calls that document good and not toxic.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    shown = pages.select(url_host("url").alias("host"), F.regexp_extract(url_path("url"), r"(\d{1,18})", 1).try_cast("long").alias("doc_id"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good")
    outcomes = shown.join(labels.select("doc_id", good), "doc_id").select("host", "good")
    return judge_urls(pages, outcomes)
