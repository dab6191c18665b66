"""URL filtering by rules and by a shrunken reputation of each host.

Labelled pages give each host a count of good outcomes. Small counts are shrunk: a host's rate towards
that of its registered domain, a domain's towards that of its public suffix, and a suffix's towards the
overall rate, each through a beta-binomial prior whose strength is estimated from the level itself. A
host is blocked only if even the upper posterior bound of its rate stays below a threshold. Explicit
rules come before the reputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookcurve.llm.tables import materialize, read_table

#: Host and path prefixes with their verdicts; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LEAST_RATE = 0.5
#: Standard deviations between the posterior mean and the upper bound.
BOUND_WIDTH = 1.645
#: Suffixes under which anyone can register: second levels of country domains, and hosts of users' own sites. Under all
#: others, the last label is the suffix.
SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "ltd", "me", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
SHARED_HOSTS = ("blogspot.com", "github.io", "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "vercel.app",
                "web.app", "wordpress.com")


def registered_domain(host: Column, second_levels: tuple[str, ...] = SECOND_LEVELS,
                      shared_hosts: tuple[str, ...] = SHARED_HOSTS) -> tuple[Column, Column]:
    """A host's registered domain and public suffix; port and final dot don't count, and an IP address is its own domain."""
    shared = "|".join(name.replace(".", r"\.") for name in shared_hosts)
    suffix = rf"(?:(?<![^.])(?:{'|'.join(second_levels)})\.[a-z]{{2}}|(?<![^.])(?:{shared})|[^.]+)$"
    name = F.regexp_replace(host, r"\.?(?::[0-9]*)?$", "")
    address = name.rlike(r"^(?:[0-9]+\.){3}[0-9]+$|^\[")
    return (F.when(address, name).otherwise(F.regexp_extract(name, r"(?:[^.]+\.)?" + suffix, 0)),
            F.when(address, "").otherwise(F.regexp_extract(name, suffix, 0)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule for the host or a domain above it whose path begins the URL's, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        rule_host, slash, rule_path = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _shrink(children: DataFrame, parents: DataFrame | None, parent: str) -> DataFrame:
    """Add ``rate`` and ``strength``: the posterior mean of each child's good share, and its sample size.

    The prior strength ``1 / r - 1`` comes from the overdispersion ``r`` of the children around their
    parents' rates, by the method of moments.
    """
    if parents is None:
        total = children.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("centre"))
        rows = children.crossJoin(F.broadcast(total.select(F.coalesce("centre", F.lit(0.5)).alias("centre"))))
    else:
        rows = children.join(parents.select(parent, F.col("rate").alias("centre")), parent)
    noise = F.col("centre") * (1 - F.col("centre"))
    excess = F.pow(F.col("good") - F.col("n") * F.col("centre"), 2) / F.greatest("n", F.lit(1)) - noise
    moments = rows.filter("n > 0").agg(
        F.try_divide(F.sum(excess), F.sum(noise * (F.col("n") - 1))).alias("raw"))
    spread = moments.select(F.least(F.greatest(F.coalesce("raw", F.lit(0.1)), F.lit(0.001)), F.lit(0.9)).alias("r"))
    prior = 1 / F.col("r") - 1
    return materialize(rows.crossJoin(F.broadcast(spread))
                       .withColumn("rate", (F.col("good") + prior * F.col("centre")) / (F.col("n") + prior))
                       .withColumn("strength", F.col("n") + prior).drop("r", "centre"), "reputation")


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reputation of every host in ``pages(id, host)``, from ``outcomes(id, good)`` with 1 or 0.

    Returns ``host``, ``n`` labelled pages, ``good`` ones, the posterior ``rate`` and its upper ``bound``.
    Hosts without labelled pages take their domain's rate. Null outcomes count as missing.
    """
    domain, suffix = registered_domain(F.col("host"))
    hosts = materialize(pages.join(outcomes.filter("good is not null"), "id", "left").groupBy("host")
                        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
                        .withColumns({"domain": domain, "suffix": suffix}), "reputation")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    rated = _shrink(hosts, _shrink(domains, _shrink(suffixes, None, ""), "suffix"), "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("strength") + 1))
    return rated.select("host", "n", "good", "rate", F.least(F.col("rate") + BOUND_WIDTH * deviation, F.lit(1.0)).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: dict[str, str] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page, with its host's reputation.

    Null URLs and URLs without ``://`` have an empty host and path and share one reputation. Repeated rows
    and null ids stay; other columns are ignored. Without outcomes nothing is blocked but by rule. An empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_reputation = F.when(F.col("bound") < LEAST_RATE, "block").otherwise("allow")
    return (parts.join(host_reputation(parts, outcomes), "host")
            .select("id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_reputation).alias("verdict"),
                    "rate", "bound", F.col("n").alias("labelled_pages")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page; a page's outcome is the quality label under its id."""
    outcomes = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return judge_urls(read_table(spark, data_dir, "pages"), outcomes).withColumnRenamed("id", "page_id")
