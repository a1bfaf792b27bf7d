"""Allow or block pages by URL rules and by the reputation of their hosts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textspace.session import cut_lineage

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Suffixes of two parts under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "org.uk")
MAX_STRENGTH = 1_000.0


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and all
    subdomains when the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # each longer rule goes before the shorter ones
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(slash + rule_path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def _prior_strength(groups: DataFrame) -> tuple[float, float]:
    """Overall rate and strength of the beta prior of ``groups (n, bad)``, by the method of moments."""
    known = groups.where("n > 0")
    n, bad, squares, count = known.agg(F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n")), F.count("*")).first()
    rate = ((bad or 0) + 0.5) / ((n or 0) + 1)
    if not n or count < 2:
        return rate, MAX_STRENGTH
    spread = known.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - rate, 2))).first()[0]
    noise = rate * (1 - rate)
    room = noise * (n - squares / n - (count - 1))
    between = (spread - noise * (count - 1)) / room if room > 0 else 0.0
    return rate, min(max(1 / between - 1, 1.0), MAX_STRENGTH) if between > 0 else MAX_STRENGTH


def host_reputation(pages: DataFrame, outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """``(host, bad_rate, bad_at_least)`` for every host of ``pages (page_id, host)``.

    ``outcomes (page_id, bad)`` labels some pages with 0 or 1.  The counts of a host are
    shrunk towards its registered domain, those of the domain towards its suffix, and
    those of the suffix towards all pages, each by a beta prior whose strength comes
    from the differences at that level.  ``bad_at_least`` lies ``certainty`` standard
    deviations below the posterior mean.
    """
    labels = outcomes.where("bad in (0, 1)").groupBy("page_id").agg(F.max("bad").alias("bad"))
    seen = pages.distinct().join(labels, "page_id", "left")
    parts = F.split("host", r"\.")
    long_suffix = F.concat_ws(".", F.slice(parts, -2, 2)).isin(*LONG_SUFFIXES) & (F.size(parts) > 2)
    last = lambda n: F.when(F.size(parts) > n, F.concat_ws(".", F.slice(parts, -n, n))).otherwise(F.col("host"))
    hosts = cut_lineage(
        seen.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.when(long_suffix, last(3)).otherwise(last(2)))
        .withColumn("suffix", F.when(long_suffix, last(2)).otherwise(last(1))),
        "host_counts",
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    (overall, for_suffix), (_, for_domain), (_, for_host) = map(_prior_strength, (suffixes, domains, hosts))

    shrunk = lambda prior, strength: (F.col("bad") + strength * prior) / (F.col("n") + strength)
    of_suffix = suffixes.select("suffix", shrunk(F.lit(overall), for_suffix).alias("suffix_rate"))
    of_domain = domains.join(of_suffix, "suffix").select("domain", shrunk(F.col("suffix_rate"), for_domain).alias("domain_rate"))
    mean, size = F.col("bad_rate"), F.col("n") + for_host
    return (
        hosts.join(of_domain, "domain")
        .withColumn("bad_rate", shrunk(F.col("domain_rate"), for_host))
        .select("host", "bad_rate", (mean - certainty * F.sqrt(mean * (1 - mean) / (size + 1))).alias("bad_at_least"))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], max_bad: float = 0.5) -> DataFrame:
    """Allow or block every row of ``pages (page_id, url)``.

    A rule decides where one fits.  Elsewhere a page is blocked when the share of bad
    pages on its host is above ``max_bad`` with high posterior certainty.

    Returns ``page_id, host, path, rule`` (null without one), ``verdict`` (allow or
    block), ``bad_rate`` and ``bad_at_least``.  A null URL, or one without ``://``, has an empty host
    and path and is judged like the pages of any host.  Repeated rows give repeated
    verdicts but count once as evidence; other columns are ignored.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    reputation = host_reputation(parsed.select("page_id", "host"), outcomes)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_at_least") > max_bad, "block").otherwise("allow")
    return parsed.join(reputation, "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_rate", "bad_at_least"
    )
