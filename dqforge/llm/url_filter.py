"""URL filtering by rules and by path templates learned from them.

Rules decide every address they fit. The others are judged by a tree of path
templates per host. A path segment below which hardly any different addresses
lie is variable and becomes a wildcard; what is left are templates. Branches of
one node whose labelled addresses are blocked about as often as all of the
node's are merged, and a template is rejected if the smoothed share of blocked
addresses among its labelled ones is high. Labels come from the addresses that
rules decide and from any that are given; a template without labels is allowed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.shared import staged, table

# Segments up to this depth form the tree; what lies deeper is one wildcard.
TREE_DEPTH = 6
# A segment with fewer different addresses below it is variable.
LEAST_ADDRESSES = 5
# Branches that differ by less than so many standard errors are alike.
ALIKE_WITHIN = 2.0
# Unlabelled evidence: so many addresses, blocked as often as allowed.
PRIOR_WEIGHT = 4.0
REJECTED_FROM = 0.9


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule (name, verdict) that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _smoothed(blocked: Column, labelled: Column) -> Column:
    return (blocked + PRIOR_WEIGHT / 2) / (labelled + PRIOR_WEIGHT)


def _generalised(addresses: DataFrame) -> DataFrame:
    """Different addresses (host, path, blocked, labelled) with their template and the branch above it."""
    segments = F.slice(F.split("path", "/"), 2, 2**31 - 1)  # the first segment is empty: paths start with a slash
    tree = staged(addresses.withColumns({"segments": segments, "above": F.lit(""), "template": F.lit("")}), "url-tree")
    for depth in range(TREE_DEPTH):
        # Whether a segment varies is decided below its own branch, after the segments before it were generalised.
        tree = tree.withColumn("value", F.get("segments", F.lit(depth)))
        usual = tree.where("value IS NOT NULL").groupBy("host", "template", "value").count().where(F.col("count") >= LEAST_ADDRESSES)
        usual = staged(usual, "usual-segments")  # as a written table, it is broadcast or met by rows that Spark can split
        step = F.when(F.col("value").isNull(), "").when(F.col("count").isNull(), "/*").otherwise(F.concat(F.lit("/"), "value"))
        above = F.when(F.col("value").isNull(), F.col("above")).otherwise(F.col("template"))
        tree = tree.join(usual, ["host", "template", "value"], "left").select(
            "host", "path", "blocked", "labelled", "segments", above.alias("above"), F.concat("template", step).alias("template")
        )
        tree = staged(tree, "url-tree")
    return tree.withColumn("template", F.when(F.size("segments") > TREE_DEPTH, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))


def learn_templates(addresses: DataFrame) -> DataFrame:
    """(host, path, template, purity) from rows of (host, path, verdict or null).

    Rows that repeat an address count once; it is blocked if any of them is.
    """
    blocked = F.max(F.when(F.col("verdict") == "block", 1).otherwise(0))
    different = addresses.groupBy("host", "path").agg(blocked.alias("blocked"), F.max(F.col("verdict").isNotNull().cast("int")).alias("labelled"))
    tree = _generalised(different)
    sums = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    templates = staged(tree.groupBy("host", "above", "template").agg(*sums), "url-templates")
    nodes = templates.groupBy("host", "above").agg(F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
    usual = _smoothed(F.col("all_blocked"), F.col("all_labelled"))
    error = F.sqrt(usual * (1 - usual) / F.col("labelled"))
    alike = (F.col("labelled") > 0) & (F.abs(_smoothed(F.col("blocked"), F.col("labelled")) - usual) <= ALIKE_WITHIN * error)
    # Branches that aren't alike stay alone, and so do those without labels.
    branch = F.when(alike, "").otherwise(F.col("template"))
    templates = staged(templates.join(nodes, ["host", "above"]).select("host", "above", "template", branch.alias("branch"), "blocked", "labelled"), "url-templates")
    merged = templates.groupBy("host", "above", "branch").agg(_smoothed(F.sum("blocked"), F.sum("labelled")).alias("purity"))
    judged = staged(templates.join(merged, ["host", "above", "branch"]).select("host", "above", "template", "purity"), "url-templates")
    return tree.join(judged, ["host", "above", "template"]).select("host", "path", "template", "purity")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Judge every address: page_id, host, path, rule, verdict, template, purity.

    ``rule`` is the longest rule that fits, or null; then the template decides.
    ``labelled`` may add known addresses to learn from: url and verdict, ``block``
    or ``allow``. A null url, or one without ``://``, has an empty host and path.
    Rows are judged one by one: repeated rows and null ids come back as they are.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    known = rows.select("host", "path", F.col("found.verdict").alias("verdict"))
    if labelled is not None:
        known = known.unionByName(labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict"))
    learned = staged(learn_templates(known), "url-verdicts")
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") >= REJECTED_FROM, "block").otherwise("allow"))
    return rows.join(learned, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.name").alias("rule"), verdict.alias("verdict"), "template", "purity"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of ``pages``."""
    return judge_urls(table(spark, folder, "pages"))


URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
    FROM pages
)
SELECT page_id, host, path,
    CASE
        WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/'
    END AS rule
FROM parts
"""
