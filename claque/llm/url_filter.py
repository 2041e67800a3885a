"""Classify URLs using explicit rules and path templates learned from labelled pages.

Each host's paths form a tree with one level per segment. From the top down, a segment becomes the
wildcard ``*`` if it is variable (an ID, or too rare to name a section), or if its labels do not
differ significantly from those of its siblings; its subtree is merged under the wildcard. A URL is
blocked if its template's smoothed bad-page rate is high. Only the DataFrame API is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.operators.columns import alias_columns, unique_column_name
from claque.operators.skew import join_lookup
from claque.plans.workspace import keeps_only_its_result, save

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches long hexadecimal IDs (including UUIDs) and numbers.
_VARIABLE_TOKEN_PATTERN = r"\b[0-9a-fA-F][0-9a-fA-F-]{15,}+(?!\w)|[0-9]+"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for building and scoring path templates.

    A segment stays literal if it has at least ``least_urls`` URLs and its bad-page rate is more
    than ``z_score`` standard errors from its siblings'. The last of the ``levels`` holds the rest
    of the path. A node's purity is its bad-page rate, smoothed with ``prior_pages`` pseudo-counts
    at its parent's purity. Templates at or above ``blocking_purity`` are blocked.
    """

    levels: int = 5
    least_urls: int = 5
    z_score: float = 3.0
    prior_pages: float = 2.0
    blocking_purity: float = 0.7


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lowercased) and ``path`` from ``url``; both are empty without ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, n), F.lit(""))
        for n in (1, 2)
    )
    host = F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    return pages.withColumns({"host": host, "path": path})


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict`` for each ``url``.

    ``is_bad`` is the label, or null for unlabelled pages. The longest matching rule applies; ties
    go to the longer host, then to a block rule. If no rule matches, the template's verdict is used.

    A null URL, or one without ``://``, has an empty host and path, has its label ignored and is
    allowed. Duplicate rows are each counted. If there are no labels, every purity is 0.
    """
    shape_col = unique_column_name("shape", pages)
    label_col = unique_column_name("label", pages)
    parsed = with_host_and_path(pages.withColumn(label_col, is_bad)).drop(
        "template", "purity"
    )
    parsed = parsed.withColumn(
        shape_col, F.regexp_replace("path", _VARIABLE_TOKEN_PATTERN, WILDCARD)
    )
    has_host = F.col("host") != ""
    labelled = parsed.select("host", shape_col, F.when(has_host, F.col(label_col)))
    templates = path_templates(labelled.toDF("host", "shape", "is_bad"), tree)
    scored = join_lookup(
        parsed.drop(label_col),
        templates.withColumnRenamed("shape", shape_col),
        ["host", shape_col],
    )
    rule = _matching_rule(rules)
    predicted = F.when(
        has_host & (F.col("purity") >= tree.blocking_purity), BLOCK
    ).otherwise(ALLOW)
    verdict_cols = {
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], predicted),
    }
    return scored.withColumns(verdict_cols).drop(shape_col)


@keeps_only_its_result
def path_templates(pages: DataFrame, tree: TemplateTree) -> DataFrame:
    """Learn a ``template`` and ``purity`` for each ``host`` and path ``shape`` from ``is_bad``."""
    counts = alias_columns(
        urls=F.count("*"), labelled=F.count("is_bad"), bad=F.count_if("is_bad")
    )
    segments = F.split(F.substring("shape", 2, F.length("shape")), "/", tree.levels)
    shapes = save(
        pages.groupBy("host", "shape").agg(*counts),
        depth=F.zeroifnull(F.max(F.size(segments))),
        purity=F.zeroifnull(F.try_divide(F.sum("bad"), F.sum("labelled"))),
    )
    hosts = _totals(shapes.rows, "host").select(
        "host",
        _smoothed_bad_rate(F.lit(shapes.figures["purity"]), tree).alias("purity"),
    )
    paths = join_lookup(shapes.rows, hosts, "host").withColumn("template", F.lit(""))
    for level in range(shapes.figures["depth"]):
        segment = F.when(
            F.col("shape") != "", F.concat(F.lit("/"), F.get(segments, level))
        )
        paths = _extend_templates(
            save(paths.withColumn("step", F.coalesce(segment, F.lit("")))).rows, tree
        )
    return paths.select("host", "shape", "template", "purity")


def _extend_templates(paths: DataFrame, tree: TemplateTree) -> DataFrame:
    """Extend each template by the next segment, ``step``, which is empty if the path has ended."""
    parent_keys = ["host", "template"]
    branches = save(_totals(paths, *parent_keys, "purity", "step")).rows
    parent_totals = _totals(branches, *parent_keys).select(
        *parent_keys,
        *alias_columns(all_labelled=F.col("labelled"), all_bad=F.col("bad")),
    )
    is_literal = (F.col("urls") >= tree.least_urls) & (F.abs(_z_score()) > tree.z_score)
    child = F.when((F.col("step") == "") | is_literal, F.col("step")).otherwise(
        f"/{WILDCARD}"
    )
    branches = join_lookup(branches, parent_totals, parent_keys).withColumn(
        "child", child
    )
    # A child with all of its parent's labels adds no evidence, so it inherits the parent's purity.
    is_narrower = F.col("labelled") < F.col("all_labelled")
    purity = F.when(is_narrower, _smoothed_bad_rate(F.col("purity"), tree)).otherwise(
        F.col("purity")
    )
    children = _totals(branches, *parent_keys, "child", "purity", "all_labelled")
    children = children.select(*parent_keys, "child", purity.alias("purity"))
    transitions = join_lookup(
        branches.select(*parent_keys, "step", "child"),
        children,
        [*parent_keys, "child"],
    )
    joined = join_lookup(paths.drop("purity"), transitions, [*parent_keys, "step"])
    return joined.withColumn("template", F.concat("template", "child")).drop(
        "step", "child"
    )


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _smoothed_bad_rate(prior: Column, tree: TemplateTree) -> Column:
    num_pages = F.col("labelled") + tree.prior_pages
    return F.coalesce(
        F.try_divide(F.col("bad") + tree.prior_pages * prior, num_pages), prior
    )


def _z_score() -> Column:
    """Return a branch's two-proportion z-score against its siblings; null if the variance is 0."""
    n_branch = F.col("labelled")
    n_total = F.col("all_labelled")
    pooled_rate = F.try_divide(F.col("all_bad"), n_total)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_branch
        * F.try_divide(n_total - n_branch, n_total)
    )
    return F.try_divide(F.col("bad") - n_branch * pooled_rate, F.sqrt(variance))


def _matching_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(*alias_columns(rule=F.lit(host + path), verdict=F.lit(verdict))),
        )
        for verdict, host, path in sorted(rules, key=precedence, reverse=True)
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
