"""Judge urls by rules and by what is known about similar paths of their host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolegraph.llm.common import ascii_lower, stored


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (host and path, verdict) that fits, as a struct; else null.

    A rule like ``example.com/de/`` fits its host and all subdomains where the
    path starts with ``/de/``. Of equally long rules the last by name counts.
    """
    fitting = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + rest))
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def segments(path: Column) -> Column:
    """The path's segments, with ``*`` for those with a digit, which name single pages, dates or versions."""
    parts = F.split(path, "/", -1)
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.when(part.rlike("[0-9]"), F.lit("*")).otherwise(part))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], prior: float = 0.1, weight: float = 5.0, reject: float = 0.8,
    similar: float = 2.0,
) -> DataFrame:
    """Block or allow each ``url`` by the longest rule that fits, else by its path template.

    Each host gets a tree of path segments. A segment becomes the wildcard ``*``
    if it holds a digit or has fewer than ``weight`` urls, however many others
    stand beside it. Urls that a rule blocks are known to be bad. A branch whose
    share of them lies within ``similar`` standard errors of its parent's is
    merged with it. The tree is as deep as the paths, but ends where
    a branch has only bad urls or none, as all below it are alike. The share is smoothed by ``weight`` urls of
    which ``prior`` are bad, and templates with ``reject`` or more are blocked.

    Returns the input's columns with ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``template``; such columns in the input are replaced.
    Null urls and urls without ``://`` have an empty host and path and are
    judged like those of any host.
    """
    whole = pages.select(F.struct("*").alias("row"))
    split = whole.withColumns({"host": url_host(F.col("row.url")), "path": url_path(F.col("row.url"))})
    ruled = split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("segments", segments(F.col("path")))
    leaves = stored(
        ruled.groupBy("host", "segments").agg(F.count("*").alias("n"), F.count_if(F.col("fit.verdict") == "block").alias("bad")),
        "url-templates",
    )

    # ``all`` and ``all_bad`` count a branch's urls, ``known`` and ``known_bad`` those of the template that it is merged with.
    hosts = leaves.groupBy("host").agg(F.sum("n").alias("all"), F.sum("bad").alias("all_bad"))
    tree = leaves.join(hosts, "host").withColumns({
        "branch": F.col("host"), "template": F.concat("host", F.lit("/*")), "known": F.col("all"), "known_bad": F.col("all_bad")})
    mixed = (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all"))
    share = (F.col("known_bad") + prior * weight) / (F.col("known") + weight)
    apart = F.abs(F.col("all_bad") / F.col("all") - share) > similar * F.sqrt(share * (1 - share) / F.col("all"))
    judged, depth = tree.filter(~mixed), 0
    tree = stored(tree.filter(mixed), "url-tree")
    while not tree.isEmpty():
        # Past its end, a path has one empty segment.
        tree = tree.drop("all", "all_bad").withColumn("segment", F.coalesce(F.get("segments", F.lit(depth)), F.lit("")))
        sizes = tree.groupBy("branch", "segment").agg(F.sum("n").alias("size"), F.sum("bad").alias("size_bad"))
        name = F.when(F.col("size") < weight, F.lit("*")).otherwise(F.col("segment"))
        sizes = sizes.withColumn("below", F.concat("branch", F.lit("/"), name))
        totals = sizes.groupBy("below").agg(F.sum("size").alias("all"), F.sum("size_bad").alias("all_bad"))
        tree = tree.join(sizes.join(totals, "below").select("branch", "segment", "below", "all", "all_bad"), ["branch", "segment"])
        tree = tree.select(
            "host", "segments", "n", "bad", F.col("below").alias("branch"), "all", "all_bad",
            F.when(apart, F.col("below")).otherwise(F.col("template")).alias("template"),
            F.when(apart, F.col("all")).otherwise(F.col("known")).alias("known"),
            F.when(apart, F.col("all_bad")).otherwise(F.col("known_bad")).alias("known_bad"),
        )
        tree, depth = stored(tree, "url-tree"), depth + 1
        going_on = mixed & (F.size("segments") >= depth)
        judged, tree = judged.unionByName(tree.filter(~going_on)), tree.filter(going_on)
    templates = stored(judged.select("host", "segments", "template", share.alias("bad_share")), "url-verdicts")
    found = ruled.join(templates, ["host", "segments"], "left")
    by_template = F.when(F.col("bad_share") >= reject, "block").otherwise("allow")
    added = {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("fit.rule"),
        "verdict": F.coalesce(F.col("fit.verdict"), by_template), "template": F.col("template"),
    }
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c not in added]
    return found.select(*kept, *(c.alias(name) for name, c in added.items()))
