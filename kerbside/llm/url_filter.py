"""URL filtering by rules and by the reputation of hosts.

A host's share of bad pages is shrunk towards that of its registered domain,
the domain's towards that of its public suffix, and the suffix's towards the
overall share. Each level is a beta prior for the one below it, as strong as
the spread of the shares at that level warrants. A host is blocked if even
the low end of its posterior is above what is acceptable, so a host with few
pages is judged by its surroundings rather than by one bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import stored

# Suffixes of two labels under which registrars sell names; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp",
                      "co.kr", "co.in", "com.br", "com.cn", "com.mx", "com.tr", "co.za")

MAX_BAD_SHARE = 0.5
# Standard deviations below the posterior mean that make the low end.
DEVIATIONS = 2.0
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for null and for a text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix of a host and the registered domain under it; a bare suffix is its own domain."""
    two = F.substring_index(host, ".", -2)
    long = two.isin(*TWO_LABEL_SUFFIXES)
    return (F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
            F.when(long, F.substring_index(host, ".", -3)).otherwise(two))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct(size, rule, verdict)`` of the longest ``(host, path, verdict)`` rule that fits, else null.

    A rule fits its host and all subdomains if the path starts with the
    rule's. ``rules`` is a short list that becomes part of the expression.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, pages, bad_pages, bad_share, low_share)`` from ``outcomes(host, bad)``.

    ``bad`` is 1, 0 or null where a page has no outcome. A host without
    outcomes gets its domain's share. No outcomes at all give a share of one half.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("host_n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("host_k"))
    # Every level and its prior are worked out from these counts; the pages are read once.
    hosts = stored(hosts.select("*", suffix.alias("suffix"), domain.alias("domain")), "host-outcomes")
    domains = hosts.groupBy("domain").agg(F.first("suffix").alias("suffix"), F.sum("host_n").alias("domain_n"), F.sum("host_k").alias("domain_k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_k").alias("suffix_k"))
    total = suffixes.agg(F.sum("suffix_n"), F.sum("suffix_k")).first()
    overall = (total[1] + 1) / (total[0] + 2) if total[0] else 0.5

    def strength(level: DataFrame, name: str) -> float:
        """Prior pages by moments: how much less the shares vary than single pages do."""
        n, share = F.col(f"{name}_n"), F.col(f"{name}_k") / F.col(f"{name}_n")
        m = level.where(n > 0).agg(F.count("*"), F.sum(n), F.sum(n * (share - overall) ** 2), F.sum(n * n)).first()
        if m[0] < 2:
            return 10.0
        single = overall * (1 - overall)
        between = (m[2] - (m[0] - 1) * single) / (m[1] - m[3] / m[1])
        return min(1000.0, max(1.0, single / between - 1)) if between > 0 else 1000.0

    def shrunk(name: str, prior: Column, m: float) -> Column:
        return (F.col(f"{name}_k") + prior * m) / (F.col(f"{name}_n") + m)

    by_suffix = suffixes.withColumn("suffix_p", shrunk("suffix", F.lit(overall), strength(suffixes, "suffix")))
    by_domain = domains.join(by_suffix, "suffix").withColumn("domain_p", shrunk("domain", F.col("suffix_p"), strength(domains, "domain")))
    m = strength(hosts, "host")
    mean = F.col("bad_share")
    return (hosts.drop("suffix").join(by_domain.select("domain", "domain_p"), "domain")
            .select("host", F.col("host_n").alias("pages"), F.col("host_k").alias("bad_pages"), shrunk("host", F.col("domain_p"), m).alias("bad_share"))
            .withColumn("low_share", mean - DEVIATIONS * F.sqrt(mean * (1 - mean) / (F.col("pages") + m + 1))))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, low_share)`` for every row of ``pages(page_id, url)``.

    The longest fitting rule decides; without one, a host is blocked if the
    low end of its share of bad pages in ``outcomes(host, bad)`` exceeds
    ``MAX_BAD_SHARE``, and allowed otherwise, unknown hosts included.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce("found.verdict", F.when(F.col("low_share") > MAX_BAD_SHARE, "block").otherwise("allow"))
    return (judged.join(host_reputation(outcomes).select("host", "low_share"), "host", "left")
            .withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "low_share"))


def page_outcomes(pages: DataFrame, noisy_share: float = 0.1) -> DataFrame:
    """``(host, bad)`` per row of ``pages(url, html)``: 1 if symbols fill over ``noisy_share`` of its text, else 0.

    A weak label for crawls that come without outcomes. Markup, scripts and
    entities are no text; a page without text has no outcome.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;|\s+", "")
    noise = F.length(F.regexp_replace("text", r"[^%*$#!|~^=+<>{}\[\]\\]+", ""))
    return (pages.select(url_parts(F.col("url"))[0].alias("host"), text.alias("text"))
            .select("host", F.when(F.length("text") > 0, (noise > noisy_share * F.length("text")).cast("int")).alias("bad")))
