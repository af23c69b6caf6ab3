"""URL filtering that follows redirects and canonical links.

Pages that redirect to each other or name the same canonical address are aliases.  Aliases
form the connected components of that graph, and a block rule that hits one address reaches
them all, so a blocked site cannot come back under another name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import cut, lower_ascii, stored
from claimlens.llm.components import components

_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """What follows the host, up to ? or #; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges (a, b) between addresses, read from ``html``.

    Relative targets are taken from the page's own host.
    """
    source = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    targets = F.array(*(F.regexp_extract(F.coalesce("html", F.lit("")), p, 1) for p in (_LINK, _REFRESH)))
    found = pages.select("url", source.alias("site"), F.explode(targets).alias("to")).where("to <> '' and url is not null")
    return found.select(F.col("url").alias("a"), F.when(F.col("to").startswith("/"), F.concat("site", "to"))
                        .otherwise(F.col("to")).alias("b"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` to rows with host and path; null where none fits.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains if the
    path starts with the rule's; the longest wins.  Every distinct host is spelt out as its
    parent domains, which are joined to the rules, so no page meets every rule.
    """
    named = rules.select(F.col("host").alias("_domain"), F.col("path").alias("_start"), F.col("verdict").alias("rule_verdict"))
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    by_host = (urls.select("host").distinct().withColumn("_domain", F.explode(domains)).join(named, "_domain")
               .groupBy("host").agg(F.collect_list(F.struct(
                   (F.length("_domain") + F.length("_start")).alias("length"), F.concat("_domain", "_start").alias("rule"),
                   "_start", "rule_verdict")).alias("_rules")))
    fitting = F.filter("_rules", lambda r: F.col("path").startswith(r["_start"]))
    return (urls.join(stored(by_host, "host-rules"), "host", "left").withColumn("_best", F.array_max(fitting))
            .withColumns({"rule": F.col("_best.rule"), "rule_verdict": F.col("_best.rule_verdict")}).drop("_rules", "_best"))


def judge(pages: DataFrame, rules: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """page_id, url, host, path, rule and verdict (allow or block) of every page.

    A page's own rule decides.  A page without one takes the decision of its aliases:
    allow if any of them is explicitly allowed, else block if any is blocked.  Pages
    without rule or decided aliases are allowed, as are null and malformed addresses.
    ``edges`` (a, b) are read from the pages unless given; linked addresses that are not
    pages themselves carry rules too.
    """
    edges = cut(edges if edges is not None else links(pages))
    parsed = lambda rows: rows.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    member = components(edges).withColumnRenamed("node", "url")
    decided = match_rules(parsed(member), rules).where("rule is not null")
    inherited = decided.groupBy("component").agg(F.min("rule_verdict").alias("inherited"))      # "allow" < "block"
    # Stored, so that Spark can split a component that holds much of the addresses.
    aliases = cut(member.join(stored(inherited, "inherited"), "component").select(F.col("url").alias("_alias"), "inherited"))
    own = match_rules(parsed(pages.select("page_id", "url")), rules)
    return (own.join(aliases, F.col("url") == F.col("_alias"), "left")
            .select("page_id", "url", "host", "path", "rule",
                    F.coalesce("rule_verdict", "inherited", F.lit("allow")).alias("verdict"),
                    F.coalesce(F.col("rule").isNull() & F.col("inherited").isNotNull(), F.lit(False)).alias("by_alias")))
