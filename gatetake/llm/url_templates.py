"""Classify URLs with explicit rules, falling back to a tree of path templates learned per host.

The tree is never collected on one machine. Each node is a row, so the same aggregations scale to hosts of any size:

1. Numbers and identifiers within a segment are normalized to `{n}` and `{id}`.
2. A segment that is rare for its host and depth is treated as variable and replaced with the wildcard `*`.
3. Sibling branches whose bad-page rate does not differ significantly from that of the branch with the most labels
   are merged with it into `*`, along with their subtrees.
4. A template's purity is its bad-page rate, smoothed towards the host's rate, which is in turn smoothed towards the
   global rate. Templates that reach the purity threshold are rejected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetake.llm.expressions import lower_ascii
from gatetake.operators.joins import lookup_join
from gatetake.storage.scratch import materialize, materialize_measured

WILDCARD = "*"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for learning the template tree.

    A segment needs at least `min_urls` URLs to stay literal, and branches merge if their z-score is below `max_z`.
    `prior_weight` is the smoothing prior's pseudo-count, and `min_purity` is the threshold for rejecting a template.
    """

    min_urls: int = 5
    max_z: float = 2.58
    prior_weight: float = 4.0
    min_purity: float = 0.75


def match_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` with its `verdict`. List order breaks ties."""
    host, path = (
        F.coalesce(
            F.regexp_extract(F.col("url").cast("string"), _HOST_PATH_PATTERN, n),
            F.lit(""),
        )
        for n in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", lower_ascii(host).alias("host"), path.alias("path")
    )
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return urls_df.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def _normalize_path() -> Column:
    return F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    ).alias("shape")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _explode_segments(shapes: DataFrame) -> DataFrame:
    """Explode each shape's template into one row per segment. `parent` is a hash of the segment's path prefix."""

    def build_node(segment: Column, depth: Column) -> Column:
        parent = F.xxhash64(F.slice("segments", 1, depth), depth)
        return F.struct(
            depth.alias("depth"), parent.alias("parent"), segment.alias("segment")
        )

    return shapes.select(
        "host", "leaf", *_COUNT_COLUMNS, F.inline(F.transform("segments", build_node))
    )


def _apply_wildcards(shapes: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Replace each segment listed in `nodes_df` with a wildcard."""
    segments_df = lookup_join(
        _explode_segments(shapes),
        nodes_df.withColumn("wildcard", F.lit(WILDCARD)),
        *nodes_df.columns,
    )
    sorted_nodes = F.sort_array(
        F.collect_list(
            F.struct("depth", F.coalesce("wildcard", "segment").alias("segment"))
        )
    )
    return shapes.drop("segments").join(
        segments_df.groupBy("leaf").agg(sorted_nodes["segment"].alias("segments")),
        "leaf",
    )


def _find_variable_segments(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    segments_df = _sum_counts(
        _explode_segments(shapes).filter("depth > 0"), "host", "depth", "segment"
    )
    return segments_df.filter(F.col("n_urls") < settings.min_urls).drop(*_COUNT_COLUMNS)


def _find_similar_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Find the branches to merge using a two-proportion z-test. Unlabelled branches always count as similar."""
    branches_df = _sum_counts(_explode_segments(shapes), "host", "parent", "segment")
    # Prefer an existing wildcard as the baseline for comparison, since the other branches would merge into it.
    priority = F.struct(
        (F.col("segment") == WILDCARD) & (F.col("n_labelled") > 0),
        "n_labelled",
        "segment",
        "n_bad",
    )
    anchors_df = branches_df.groupBy("host", "parent").agg(
        F.max(priority).alias("anchor")
    )
    n, n_bad, anchor_n, anchor_n_bad = map(
        F.col, ("n_labelled", "n_bad", "anchor.n_labelled", "anchor.n_bad")
    )
    pooled_rate = F.try_divide(n_bad + anchor_n_bad, n + anchor_n)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), anchor_n))
    )
    z_score = F.try_divide(
        F.abs(F.try_divide(n_bad, n) - F.try_divide(anchor_n_bad, anchor_n)),
        F.sqrt(variance),
    )
    return (
        lookup_join(branches_df, anchors_df, "host", "parent")
        .filter(
            (F.col("segment") != F.col("anchor.segment"))
            & (F.coalesce(z_score, F.lit(0.0)) < settings.max_z)
        )
        .select(
            "host",
            "parent",
            F.explode(F.array("segment", "anchor.segment")).alias("segment"),
        )
        .distinct()
    )


def learn_templates(
    urls_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates from (`host`, `path`, `is_bad`) rows, where a null `is_bad` means unlabelled.

    Returns one row per `host` and `shape` (normalized path), with its `template`, `purity` and `rejected` flag.
    """
    counts = (F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
    shapes = urls_df.groupBy("host", _normalize_path()).agg(
        *(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS))
    )
    shapes, metrics = materialize_measured(
        shapes.withColumns(
            {"leaf": F.monotonically_increasing_id(), "segments": F.split("shape", "/")}
        ),
        "url-shapes",
        F.coalesce(F.try_divide(F.sum("n_bad"), F.sum("n_labelled")), F.lit(0.0)).alias(
            "share"
        ),
    )
    for find_wildcards in (_find_variable_segments, _find_similar_branches):
        shapes = materialize(
            _apply_wildcards(shapes, find_wildcards(shapes, settings)), "url-templates"
        )

    def smooth_rate(prior: Column) -> Column:
        return (F.col("n_bad") + settings.prior_weight * prior) / (
            F.col("n_labelled") + settings.prior_weight
        )

    leaves_df = shapes.withColumn("template", F.array_join("segments", "/"))
    host_priors_df = _sum_counts(leaves_df, "host").select(
        "host", smooth_rate(F.lit(metrics["share"])).alias("prior")
    )
    purity = smooth_rate(F.col("prior"))
    is_rejected = (purity >= settings.min_purity) & (F.col("n_bad") > 0)
    templates_df = lookup_join(
        _sum_counts(leaves_df, "host", "template"), host_priors_df, "host"
    )
    scored_df = templates_df.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("rejected")
    )
    return lookup_join(
        leaves_df.select("host", "shape", "template"), scored_df, "host", "template"
    )


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each (`page_id`, `url`) row, training on `labels_df` (`page_id`, `is_bad`) and on the rule verdicts.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row. The host follows the
    first `://` and is ASCII-lowercased, and the path ends before `?` or `#`. A matching rule determines the verdict;
    otherwise it is `block` for a rejected template and `allow` for any other.

    A URL that is null or has no `://` gets an empty host and path. A template with no bad pages is never rejected.
    Null labels are ignored, and conflicting labels resolve to bad. Rows with null or duplicate ids are all classified
    and counted. Other columns are ignored, and empty input produces empty output.
    """
    matched_df = match_rules(pages_df, rules)
    labelled_df = lookup_join(
        matched_df,
        labels_df.groupBy("page_id").agg(F.bool_or("is_bad").alias("is_bad")),
        "page_id",
    )
    templates_df = learn_templates(
        labelled_df.withColumn("is_bad", F.expr("coalesce(verdict = 'block', is_bad)")),
        settings,
    )
    verdict_expr = "coalesce(verdict, if(rejected, 'block', 'allow')) AS verdict"
    scored_df = lookup_join(
        matched_df.select("*", _normalize_path()), templates_df, "host", "shape"
    )
    return scored_df.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, "template", "purity"
    )
