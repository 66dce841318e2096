"""URL rules that reach a page's aliases.

Rules allow or block a host, with its subdomains, below a path. A page that no
rule fits takes the decision of its aliases: the pages that redirects and
canonical links connect with it, directly or over others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.llm.graph import components

LINK = r"(?is)<link\b[^>]*?\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?is)<meta\b[^>]*?\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"
# Parameters that follow a visit and don't change the page.
TRACKING = r"[?&](utm_[^=&]*|ref)=[^&]*"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for a page's URL: without scheme, fragment, tracking parameters and last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.regexp_replace(query, "^&", "?"))


def fitting(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null where none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def absolute(page: Column, link: Column) -> Column:
    """``link`` as a full URL, read from ``page``: with its own host, below the page's, or beside the page."""
    site = F.concat(F.lit("http://"), host_of(page))
    return (
        F.when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link)).when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.regexp_replace(path_of(page), "[^/]*$", ""), link))
    )


def aliases(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between the addresses of pages and of what they redirect or canonically link to."""
    tag = F.array(
        F.when(F.contains(F.lower("html"), F.lit("canonical")), F.regexp_extract(F.regexp_extract("html", LINK, 0), HREF, 1)),
        F.when(F.contains(F.lower("html"), F.lit("refresh")), F.regexp_extract(F.regexp_extract("html", REFRESH, 0), TARGET, 1)),
    )
    found = pages.select("url", F.explode(tag).alias("to")).where("to != ''")
    return found.select(address(F.col("url")).alias("a"), address(absolute(F.col("url"), F.col("to"))).alias("b")).where("a != '' and b != ''")


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, edges: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of ``url``; such columns are replaced.

    The rule that fits a page decides. Without one, a page is allowed if a rule allows any of its
    aliases, blocked if one blocks any, and else allowed. Pages of one address are aliases of each
    other. ``edges`` (``a``, ``b``: addresses) default to the redirects and canonical links in column
    ``html``. URLs that are null or have no ``://`` have no host, rule or alias and are allowed.
    """
    edges = aliases(pages) if edges is None else edges
    named = (
        pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "_at": address(F.col("url"))})
        .withColumn("_own", fitting(rules, F.col("host"), F.col("path")))
    )
    ruled = named.where("_at != ''").groupBy("_at").agg(F.min("_own.verdict").alias("verdict"))  # allow sorts before block
    groups = components(edges).persist()
    inside = ruled.join(groups, ruled["_at"] == groups["node"], "left").select("_at", "verdict", F.coalesce("component", "_at").alias("component"))
    decided = inside.groupBy("component").agg(F.min("verdict").alias("_inherited")).where("_inherited is not null")
    inherited = inside.join(decided, "component").select("_at", "_inherited")
    return named.join(inherited, "_at", "left").select(
        *[c for c in named.columns if c not in ("_at", "_own")], F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", "_inherited", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge(pages.select("page_id", "url"), RULES, aliases(pages)).select("page_id", "host", "path", "rule", "verdict")
