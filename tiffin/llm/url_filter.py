"""Allow and block decisions for web pages, shared by all addresses of the same page."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Parameters that only record where a visitor came from.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"
# What marks a usual address among the ends of links.
PLAIN = "page:"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The fitting rule with the longest host and path, as (rule, verdict); null if none fits."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*fits)


def plain_address(url: Column) -> Column:
    """The address that sites redirect the usual variants to: no scheme, ``www.`` or ``m.``, tracking parameter, fragment, ``.html`` or last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), rf"(^|&)({TRACKING})=[^&]*", "")
    query = F.regexp_replace(query, "^&+", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    return F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    path = path_of(url)

    def step(done: Column, name: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(name == "..", up).when(name == ".", done).otherwise(F.array_append(done, name))

    names = F.aggregate(F.split(F.substr(path, F.lit(2)), "/"), F.array().cast("array<string>"), step)
    last = F.when(path.rlike(r"/\.\.?\z") & (F.size(names) > 0), "/").otherwise("")
    taken = F.concat(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.lit("/"), F.array_join(names, "/"), last, F.regexp_extract(url, r"(?s)^[^?#]*(.*)\z", 1))
    return F.when(path.rlike(r"/\.\.?(/|\z)"), taken).otherwise(url)


def resolved(link: Column, base: Column) -> Column:
    """The full url of a link in a page with the url ``base`` (RFC 3986); null for an empty link, and for one without a host such as ``mailto:``."""
    before = lambda end: F.regexp_extract(base, end, 0)
    site = before(r"(?s)^.*?://[^/?#]*")
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    return without_dots(
        F.when(link == "", None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.rlike(r"^[^:]*://"), link))
        .when(link.startswith("//"), F.concat(before(r"(?s)^.*?:(?=//)"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(before(r"(?s)^[^?#]*"), link))
        .when(link.startswith("#"), F.concat(before(r"(?s)^[^#]*"), link))
        .otherwise(F.concat(site, folder, link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's url with its canonical link and its redirect, and all these urls with their usual addresses.

    Usual addresses start with ``PLAIN``, so that none is taken for a url.
    """
    tag = lambda pattern: F.regexp_extract("html", pattern, 0)
    href = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
    canonical = F.regexp_extract(tag(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), href, 1)
    redirect = F.regexp_extract(tag(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    base = F.regexp_extract(tag(r"""(?i)<base\b[^>]*\bhref\b[^>]*>"""), href, 1)
    given = pages.filter(F.col("url").contains("://")).select("url", F.filter(F.array(canonical, redirect), lambda link: link != "").alias("links"), base.alias("base"))
    # Few pages have links, and only theirs are resolved.
    linked = given.filter(F.size("links") > 0).select("url", F.explode("links").alias("link"), F.coalesce(resolved(F.col("base"), F.col("url")), "url").alias("base"))
    targets = linked.select("url", resolved(F.col("link"), F.col("base")).alias("target")).dropna()
    found = given.select("url", F.col("url").alias("target")).union(targets)
    plain = F.concat(F.lit(PLAIN), plain_address(F.col("target")))
    sides = F.explode(F.array(*(F.struct(F.col(end).alias("a"), plain.alias("b")) for end in ("url", "target"))))
    return found.select(sides.alias("link")).select("link.a", "link.b").distinct()


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` by their ``url``.

    A page that a rule fits takes that rule's verdict. Any other page takes its verdict from its aliases: the urls it is
    connected with by ``links`` (a, b), which hold redirects and canonical links; ends that start with ``PLAIN`` only
    connect, and fit no rule. One allowed alias allows it, else one
    blocked alias blocks it, else it is allowed. Null urls and urls without ``://`` have no aliases, and are allowed.
    Columns of ``pages`` with the names of the results are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    url = F.col("url")
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url)}).withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    groups = connected_components(links)
    ruled = groups.filter(~F.col("node").startswith(PLAIN)).withColumn("verdict", matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    verdicts = ruled.groupBy("component").agg(F.min("verdict").alias("verdict")).dropna()  # "allow" comes before "block"
    aliases = groups.join(verdicts, "component").select(F.col("node").alias("url"), F.col("verdict").alias("_alias"))
    return (
        judged.join(aliases, "url", "left")
        .withColumns({"rule": F.col("_match.rule"), "verdict": F.coalesce("_match.verdict", "_alias", F.lit("allow"))})
        .select(*pages.columns, "host", "path", "rule", "verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page, with the rule that gave it."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).drop("url")
