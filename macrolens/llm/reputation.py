"""Judge URLs by rules and by the reputation of their hosts.

A host with few labelled pages says little by itself, so its rate of bad pages is drawn
towards that of its registered domain, the domain's towards that of its public suffix,
and the suffix's towards the overall rate.  How strongly each level is drawn comes from
how much rates differ at that level beyond chance (beta-binomial moments).  A host is
blocked when even the lower bound of its rate is above the limit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.session import materialize, read_table

#: (verdict, host, start of path); a rule covers the host and its subdomains.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Second-level names under which country domains register, as in co.uk.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix and the registered domain of a host, without its port and login."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.")
    size = F.size(labels)
    two = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, size - 2).isin(*SHARED_SECOND_LEVEL)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), size - n + 1), n), ".")
    return F.when(two, last(2)).otherwise(last(1)), F.when(two, last(3)).otherwise(last(2))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as written, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for what, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Each host's share of bad pages with a lower bound.

    ``outcomes`` has a row for each page: host, and bad (boolean, null if unlabelled).
    Returns host, n_labelled, n_bad, bad_rate, bad_rate_low.  A host without labels gets the
    rate of what stands above it; with no label at all the rate is that of a flat prior.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    rated = (outcomes.groupBy("host").agg(F.count("bad").alias("n_host"), F.count_if("bad").alias("bad_host"))
             .withColumns({"suffix": suffix, "domain": domain}))
    rated = materialize(rated, outcomes.sparkSession, "host-outcomes")  # every level below reads it again
    total = rated.agg(F.sum("n_host").alias("n"), F.sum("bad_host").alias("bad")).first()
    n, bad = total.n or 0, total.bad or 0
    rated = rated.withColumn("mean_all", F.lit((bad + 0.5) / (n + 1)))
    above = "all"
    for level in LEVELS:
        if level != "host":
            counts = rated.groupBy(level).agg(F.sum("n_host").alias(f"n_{level}"), F.sum("bad_host").alias(f"bad_{level}"))
            rated = rated.join(counts, level)
        seen, hits, mean = F.col(f"n_{level}"), F.col(f"bad_{level}"), F.col(f"mean_{above}")
        # One row for each unit of this level; its hosts share the figures.
        units = rated.where(seen > 0).groupBy(level).agg(F.first(seen).alias("n"), F.first(hits).alias("bad"), F.first(mean).alias("m"))
        apart = units.agg(F.sum(F.pow(F.col("bad") / F.col("n") - F.col("m"), 2) * F.col("n") / (F.col("m") * (1 - F.col("m")))).alias("spread"),
                          F.count("*").alias("units"), F.sum(F.col("n") - 1).alias("freedom")).first()
        within = ((apart.spread or 0) - apart.units) / apart.freedom if apart.freedom else 0
        strength = 1 / min(max(within, 1e-3), 0.5) - 1
        rated = rated.withColumns({f"mean_{level}": (mean * strength + hits) / (strength + seen), "weight": strength + seen})
        above = level
    rate = F.col("mean_host")
    low = F.greatest(F.lit(0.0), rate - z * F.sqrt(rate * (1 - rate) / (F.col("weight") + 1)))
    return rated.select("host", F.col("n_host").alias("n_labelled"), F.col("bad_host").alias("n_bad"),
                        rate.alias("bad_rate"), low.alias("bad_rate_low"))


def filter_urls(pages: DataFrame, labels: DataFrame, most_bad: float = 0.5, rules=RULES) -> DataFrame:
    """A verdict for the URL of each page.

    ``pages`` has page_id and url, ``labels`` has page_id and bad for some pages.  Rules
    come first; other pages are blocked when the lower bound of their host's share of bad
    pages is above ``most_bad``.  A null or malformed URL has an empty host, which is
    judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    marks = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = host_reputation(split.join(marks, "page_id", "left"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")
    return (split.join(reputation, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
                    "n_labelled", "bad_rate", "bad_rate_low"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page; pages labelled toxic or of low quality count as bad."""
    labels = read_table(spark, sf_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return filter_urls(read_table(spark, sf_dir, "pages"), labels)
