"""Blocking pages by URL: rules first, then templates learned per host.

`apply_rules` gives each URL the longest rule that fits its host and path. Pages that a rule decides serve
as labels for the others. `learn_templates` builds a tree of path templates for each host, one segment at a
time: next segments that hold at least a share `FREQUENT` of a node's pages are kept, and the rare ones become
a wildcard. Sibling branches whose shares of blocked labels don't differ by more than chance are merged. A
template is rejected if the smoothed share of blocked pages among its labelled ones is high enough. Labels
that come from few of the segments behind a wildcard say nothing about the others, so they reject nothing.

Odd input: a null URL, or one without `://`, has an empty host and path, fits no rule and is allowed.
Paths may be of any depth. Repeated rows get the same verdict; other columns are
carried along untouched.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import small_side, stored
from tidepool.sources.tables import read_table

#: (verdict, host, path): a rule holds for the host and its subdomains, and for paths that start like it.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Share of a node's pages from which a segment is kept in templates.
FREQUENT = 0.05
#: A node with fewer pages isn't split further; the rest of its paths is one wildcard.
MIN_PAGES = 5
#: Weight of the overall share of blocked labels in a template's share.
SMOOTHING = 5.0
#: A template is rejected from this share on, if it has at least so many labelled pages.
PURITY = 0.9
MIN_LABELS = 5
#: Labels must reach this share of the segments that equally many labels would reach if spread evenly.
SPREAD = 0.75


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty without `://`."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def apply_rules(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as `host/path`, and its verdict; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, site, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        name, verdict = F.when(fits, site + start).otherwise(name), F.when(fits, what).otherwise(verdict)
    return name, verdict


def learn_templates(pages: DataFrame) -> DataFrame:
    """Rows (host, path, template, rejected), one a path, from rows (host, path, label): label is block, allow or null."""
    paths = pages.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count_if(F.col("label") == "block").alias("blocked"), F.count("label").alias("labelled"))
    segments = F.filter(F.split("path", "/"), lambda part: part != "")
    paths = stored(paths.withColumns({
        "parts": segments, "template": F.lit(""), "wild": F.array().cast("array<int>"), "open": F.size(segments) > 0}), "paths")
    node = ["host", "template"]
    for level in count():
        part = F.get("parts", F.lit(level))
        children = stored(paths.where("open").groupBy(*node, part.alias("part")).agg(F.sum("pages").alias("pages")), "children")
        nodes = stored(children.groupBy(*node).agg(F.sum("pages").alias("all_pages")), "nodes")
        if nodes.isEmpty():
            break
        # null for a node with too few pages, which ends there; no entries if all its next segments are rare
        often = F.when(F.col("pages") >= FREQUENT * F.col("all_pages"), F.col("part"))
        split = children.join(small_side(nodes), node).where(F.col("all_pages") >= MIN_PAGES)
        kept = stored(split.groupBy(*node).agg(F.collect_list(often).alias("kept")), "kept")
        ends, rare = F.col("open") & F.col("kept").isNull(), F.col("open") & ~F.array_contains("kept", part)
        step = F.when(~F.col("open"), "").when(ends, "/**").when(rare, "/*").otherwise(F.concat(F.lit("/"), part))
        paths = stored(paths.join(small_side(kept), node, "left").withColumns({
            "template": F.concat("template", step),
            "wild": F.when(rare, F.array_append("wild", F.lit(level))).otherwise(F.col("wild")),
            "open": F.col("open") & ~ends & (F.size("parts") > level + 1)}).drop("kept"), "paths")

    # siblings differ in their last literal segment only
    siblings = F.regexp_replace("template", r"/[^/*]+((?:/\*+)*)$", "/*$1")
    totals = paths.groupBy("host", "template").agg(
        F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"), F.avg((F.col("labelled") > 0).cast("int")).alias("known"),
    ).withColumn("siblings", siblings)
    totals = stored(totals, "templates")
    merged = totals.where("labelled > 0").groupBy("host", "siblings").agg(F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
    overall = totals.agg((F.sum("blocked") / F.sum("labelled"))).first()[0] or 0.0
    pooled = F.col("all_blocked") / F.col("all_labelled")
    chance = F.sqrt(pooled * (1 - pooled) / F.col("labelled"))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.col("labelled") - pooled) <= 2 * chance)
    blocked, labelled = (F.when(alike, F.col(f"all_{name}")).otherwise(F.col(name)) for name in ("blocked", "labelled"))
    judged = totals.join(merged, ["host", "siblings"], "left").join(_one_sided(paths, totals), ["host", "template"], "left").select(
        "host", "template", (F.col("one_sided").isNull() & (labelled >= MIN_LABELS) & ((blocked + SMOOTHING * overall) / (labelled + SMOOTHING) >= PURITY)).alias("rejected"))
    return paths.select("host", "path", "template").join(small_side(stored(judged, "judged")), ["host", "template"])


def _one_sided(paths: DataFrame, totals: DataFrame) -> DataFrame:
    """Templates (host, template, one_sided) whose labels come from few of the segments behind one of their wildcards."""
    partly = totals.where("known > 0 AND known < 1").select("host", "template", "known")
    behind = paths.select("host", "template", "labelled", "parts", F.explode("wild").alias("level"))
    behind = behind.groupBy("host", "template", "level", F.get("parts", F.col("level")).alias("part")).agg(
        F.count("*").alias("paths"), F.max(F.col("labelled") > 0).alias("reached"))
    expected = F.sum(1 - F.pow(1 - F.col("known"), F.col("paths")))
    spread = behind.join(partly, ["host", "template"]).groupBy("host", "template", "level").agg((F.count_if("reached") / expected).alias("spread"))
    return spread.where(F.col("spread") < SPREAD).select("host", "template", F.lit(True).alias("one_sided")).distinct()


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Rows (page, host, path, rule, verdict, template): the page's row as it was, and what was found."""
    host, path = split_url("page.url")
    rows = pages.select(F.struct(*pages.columns).alias("page")).withColumns({"host": host, "path": path})
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "verdict": verdict})
    templates = stored(learn_templates(rows.select("host", "path", F.col("verdict").alias("label"))), "learned")
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return rows.join(templates, ["host", "path"], "left").select(
        "page", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    found = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return found.select("page.page_id", "host", "path", "rule", "verdict", "template")
