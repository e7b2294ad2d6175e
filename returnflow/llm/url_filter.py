"""Allow and block rules for URLs, found through a blocked Bloom filter.

A rule names a host and a path; it fits that host and its subdomains where the
URL's path starts with the rule's.  So a URL fits a rule exactly when the rule
is one of the URL's own (host suffix, path prefix) pairs.  A blocked Bloom
filter of the listed rules, whose probes touch one 512-bit block each, lets
through the few pairs that may be listed; an exact hash join then removes the
false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import blocks_for, bloom_filter, may_hold


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host (A-Z as a-z) after the first ``://``, and the path after it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def judged_urls(urls: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """``urls`` with a struct ``judged``: host, path, rule and verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of several fitting rules
    the longest (host and path together) wins, then the longest host.  A URL
    that fits none has a null rule and the verdict ``unlisted``.  A null URL or
    one without ``://`` has an empty host and path.  Rules with nulls fit
    nothing; of rules listed twice, the alphabetically last verdict holds.  All
    columns and rows of ``urls`` stay as they are.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    ).select(F.struct("host", "path").alias("key"), "verdict")
    # The rules' own depths and path lengths are the only ones worth trying.
    depths, lengths = listed.agg(
        F.collect_set(F.size(F.split("key.host", r"\."))), F.collect_set(F.length("key.path"))
    ).first()
    blocks = blocks_for(listed.count())
    filter_words = bloom_filter(listed.select("key"), blocks).scalar()

    host, path = url_parts(F.col("url"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.array(*(F.lit(d) for d in depths)).cast("array<int>"), lambda d: d <= F.size(labels)),
        lambda d: F.array_join(F.slice(labels, -d, d), "."),
    )
    prefixes = F.transform(
        F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    tried = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.struct(h.alias("host"), p.alias("path")))))
    candidates = urls.select(F.col(url).alias("url")).distinct().select("url", host.alias("host"), path.alias("path")).select(
        "url", F.explode(tried).alias("key")
    )
    rule = F.concat("key.host", "key.path")
    found = candidates.where(may_hold(F.col("key"), filter_words, blocks)).join(listed, "key").groupBy("url").agg(
        F.max(F.struct(F.length(rule).alias("length"), F.length("key.host").alias("host_length"), rule.alias("rule"), "verdict")).alias("best")
    ).select(F.col("url").alias("found_url"), "best")
    host, path = url_parts(urls[url])
    best = found["best"]
    judged = F.struct(
        host.alias("host"), path.alias("path"), best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(unlisted)).alias("verdict")
    )
    return urls.join(found, urls[url] == found["found_url"], "left").select(*(urls[c] for c in urls.columns), judged.alias("judged"))
