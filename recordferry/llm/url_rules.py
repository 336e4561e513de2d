"""Allow and block rules for URLs that also hold for their aliases.

A rule names a host and a path, and fits that host and its subdomains where
the path starts with the rule's; the longest fitting rule decides. A page
without a rule takes the decision of its aliases: addresses that redirect to
it or name it as canonical, directly or through others. These links form a
graph whose connected components are found by distributed jobs. Within a
component an explicit allow takes precedence over a block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.components import connected_components
from recordferry.session import materialize

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"), (BLOCK, "com/de/"),
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?<=[?&])(utm_[^&]*|ref=[^&]*|gclid=[^&]*|fbclid=[^&]*)(&|$)"
_CANONICAL = r"""(?is)<link\s[^>]*\brel\s*=\s*["']?canonical["']?[^>]*>"""
_REFRESH = r"""(?is)<meta\s[^>]*\bhttp-equiv\s*=\s*["']?refresh["']?[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """Host in lower case; empty for NULL and for texts without ``://``."""
    found = F.translate(F.regexp_extract(url, _URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(found, F.lit(""))


def path(url: Column) -> Column:
    """Path without query and fragment; empty like ``host``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """One text for the spellings of a URL that servers answer alike: without
    scheme, fragment, tracking parameters and the slash at the end."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), r"[?&]$", "")
    return F.when(host(url) != "", F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), kept))


def _without_dots(place: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(place, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                        # the first part is the empty one before the first slash
                        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                        .otherwise(F.concat(done, F.array(step))))
    return F.when(place.rlike(r"/\.\.?(/|$)"), F.array_join(taken, "/")).otherwise(place)


def resolved(target: Column, url: Column) -> Column:
    """The full URL of a link on the page ``url``, as browsers find it."""
    place, rest = (F.regexp_extract(target, r"(?s)^([^?#]*)(.*)$", k) for k in (1, 2))
    folder = F.regexp_replace(path(url), r"[^/]*$", "")
    full = (F.when(place == "", path(url)).when(place.startswith("/"), place)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), place)))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("#"), url)
            .when(host(url) != "", F.concat(F.lit("http://"), host(url), _without_dots(full), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for the canonical link and the redirect in a page's
    HTML, as written there."""
    targets = F.array(F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1),
                      F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _REFRESH_URL, 1))
    written = pages.select("url", F.explode(targets).alias("target")).where("target != ''")
    # HTML writes the & between parameters as an entity
    return written.withColumn("target", F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&"))


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls (host, path, ...)`` plus ``rule`` and ``decision`` of the longest
    fitting rule of ``rules (decision, rule)``; both NULL if none fits.

    Each distinct host is looked up once, by all its parent domains."""
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    known = rules.select(F.substring_index("rule", "/", 1).alias("parent"), F.struct(
        F.length("rule").alias("length"), "rule", "decision",
        F.expr("substring(rule, instr(rule, '/'))").alias("path")).alias("known"))
    by_host = (urls.select("host").distinct().withColumn("parent", F.explode(parents)).join(known, "parent")
               .groupBy("host").agg(F.sort_array(F.collect_set("known"), asc=False).alias("known")))
    fitting = F.get(F.filter("known", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    return (urls.join(by_host, "host", "left").withColumn("_fitting", fitting)
            .select(*urls.columns, F.col("_fitting.rule").alias("rule"), F.col("_fitting.decision").alias("decision")))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page of ``pages
    (page_id, url, html)``.

    ``links (url, target)`` adds redirects known from elsewhere, such as a
    crawler's log. Relative targets start from the page's own URL. Pages that no rule reaches are allowed, as are NULL URLs
    and texts that are no URL. Repeated pages each get their row.
    """
    url = F.col("url")
    linked = page_links(pages)
    linked = linked.union(links.select("url", "target")) if links is not None else linked
    linked = linked.select("url", resolved(F.col("target"), url).alias("target"))
    linked = materialize(linked.where(address(url).isNotNull() & address(F.col("target")).isNotNull()), "links")
    judged = materialize(with_rule(pages.select(
        "page_id", host(url).alias("host"), path(url).alias("path"), F.xxhash64(address(url)).alias("node"),
        address(url).isNotNull().alias("real")), rules), "pages")
    targets = with_rule(linked.select(host(F.col("target")).alias("host"), path(F.col("target")).alias("path"),
                                      F.xxhash64(address(F.col("target"))).alias("node")).distinct(), rules)
    # each link joins its two addresses under the target as shared key
    source, target = F.xxhash64(address(url)), F.xxhash64(address(F.col("target")))
    aliases = connected_components(linked.select(source.alias("node"), target.alias("key"))
                                   .union(linked.select(target, target)))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(aliases, "node", "left").withColumn("component", F.coalesce("component", "node"))

    decided = (placed(judged.where("real").select("node", "decision").union(targets.select("node", "decision")))
               .where("decision IS NOT NULL").groupBy("component")
               # an explicit allow comes first, also in the alphabet
               .agg(F.min("decision").alias("shared")))
    inherited = F.when(F.col("real"), F.col("shared"))
    return (placed(judged).join(decided, "component", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("decision", inherited, F.lit(ALLOW)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page by the standing rules and its aliases."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(list(RULES), "decision string, rule string"))
