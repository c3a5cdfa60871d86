"""Filter URLs with explicit rules, falling back to learned path templates when no rule matches.

A host's paths form a tree with one branch per segment. Templates are learned from it in three steps:

1. Generalise variable segments: numbers and long hexadecimal ids become ``{n}`` and ``{id}``, and rare segments
   become ``*`` at positions that have many of them.
2. Merge sibling branches with statistically similar labels into one ``*`` branch, pooling their label counts.
3. Reject a template if the smoothed fraction of its labelled URLs that are bad is high.

Every step is a built-in aggregation or join over per-path counts, so no single task has to process a whole large host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from ridelens.llm.expressions import unwrap_rows, wrap_rows
from ridelens.operators.joins import join_dimension
from ridelens.runtime import ScratchSpace, materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WILDCARD = "*"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's host and path, e.g. ``example.org/news/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising segments, merging branches and rejecting templates."""

    # A segment is rare below min_urls URLs. A position is variable once it has min_variants rare or similar segments.
    min_urls: int = 3
    min_variants: int = 5
    # A branch is similar if its bad URL rate is within both max_z standard errors and max_gap of the pooled rate.
    max_z: float = 2.0
    max_gap: float = 0.25
    # Pseudocount added to both the good and bad label counts of each template.
    smoothing: float = 1.0
    reject_from: float = 0.8


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, _UPPER, _UPPER.lower()), path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Assign an allow or block verdict to each row's ``url``.

    The longest matching rule applies, with ``block`` taking precedence on ties. If no rule matches, the URL's template
    determines the verdict. Templates are learned from all rows. Labels come from ``is_bad`` where it is provided and
    non-null, and otherwise from the rule verdicts, so rules generalise to similar branches that they do not cover.

    Adds ``host``, ``path``, ``rule`` (null if none matches), ``template``, ``purity`` (the template's smoothed bad URL
    rate) and ``verdict``. Null and malformed URLs get an empty host and path. Templates without labels are allowed,
    and duplicate rows are counted once per occurrence.
    """
    host, path = url_parts("url")
    parsed = wrap_rows(pages, host=host, path=path, label=lit(is_bad).cast("boolean"))
    urls = parsed.withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "shape": _mask_url(col("host"), col("path")),
        }
    )
    label = coalesce("label", col("fit.verdict") == "block")
    count_exprs = (
        count("*").alias("n_urls"),
        count(label).alias("n_labelled"),
        count_if(label).alias("n_bad"),
    )

    with ScratchSpace(pages.sparkSession) as scratch:
        shapes = scratch.write(urls.groupBy("shape").agg(*count_exprs))
        templates = materialize(
            _learn_templates(shapes, settings, scratch), "templates"
        )

    template_verdict = when(col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    verdict_columns = {
        "rule": col("fit.name"),
        "verdict": coalesce("fit.verdict", template_verdict),
    }
    classified = join_dimension(urls, templates, "shape", "left").withColumns(
        verdict_columns
    )
    return unwrap_rows(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _mask_url(host: Column, path: Column) -> Column:
    """Return the URL's shape: host plus path with ids and numbers masked. Each segment is a level of the host tree."""
    without_ids = regexp_replace(path, "[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}")
    return concat(host, regexp_replace(without_ids, "[0-9]+", "{n}"))


def _learn_templates(
    shapes: DataFrame, settings: TemplateSettings, scratch: ScratchSpace
) -> DataFrame:
    """Compute the ``template`` and ``purity`` of each URL shape."""
    generalised = scratch.write(_generalise(shapes, settings, scratch))
    branches = scratch.write(_sum_counts(generalised, "branch"))
    merged = scratch.write(_merge_similar_branches(branches, settings, scratch))
    purity = (col("n_bad") + settings.smoothing) / (
        col("n_labelled") + 2 * settings.smoothing
    )
    templates = _sum_counts(merged, "template").select(
        "template", purity.alias("purity")
    )
    scored_branches = join_dimension(
        merged.select("branch", "template"), templates, "template"
    )
    return join_dimension(
        generalised.select("shape", "branch"), scored_branches, "branch"
    ).drop("branch")


def _sum_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _apply_wildcards(path_col: str, levels: Column) -> Column:
    """Replace the path segments at the given levels with wildcards."""

    def mask_segment(segment: Column, level: Column) -> Column:
        return when(array_contains(levels, level), _WILDCARD).otherwise(segment)

    return array_join(transform(split(path_col, "/"), mask_segment), "/")


def _explode_segments(df: DataFrame, path_col: str) -> DataFrame:
    """Explode paths into one narrow row per segment after the host, keeping the cost linear in path length.

    ``place`` is a hash of the host, path depth and segment level. ``family`` is a hash of the path excluding this
    segment, so it is shared by sibling branches that differ only at this level.
    """

    def hash_part(segment: Column, level: Column) -> Column:
        return xxhash64(level, segment)

    parts = split(path_col, "/")
    path_struct = struct(
        xxhash64(path_col).alias("walk_id"),
        xxhash64(parts[0], size(parts)).alias("tree"),
        aggregate(
            transform(parts, hash_part),
            lit(0).cast("long"),
            lambda a, b: a.bitwiseXOR(b),
        ).alias("all_parts"),
        parts.alias("parts"),
    )
    paths = df.select(*_COUNT_COLUMNS, inline(array(path_struct)))
    segments = paths.select("*", posexplode("parts").alias("level", "segment")).filter(
        col("level") > 0
    )
    segment_hash = hash_part(col("segment"), col("level"))
    return segments.select(
        "walk_id",
        "level",
        *_COUNT_COLUMNS,
        xxhash64("tree", "level").alias("place"),
        xxhash64("tree", segment_hash).alias("node"),
        xxhash64(col("all_parts").bitwiseXOR(segment_hash), "level").alias("family"),
    )


def _generalise(
    shapes: DataFrame, settings: TemplateSettings, scratch: ScratchSpace
) -> DataFrame:
    """Add ``branch``: the shape with rare segments replaced by wildcards at positions that have many of them."""
    segments = _explode_segments(shapes, "shape")
    nodes = segments.groupBy("place", "node").agg(F.sum("n_urls").alias("n_urls"))
    rare = scratch.write(nodes.filter(col("n_urls") < settings.min_urls).drop("n_urls"))
    variable_positions = (
        rare.groupBy("place")
        .count()
        .filter(col("count") >= settings.min_variants)
        .select("place")
    )
    to_mask = join_dimension(
        segments,
        join_dimension(rare, variable_positions, "place").select("node"),
        "node",
    )
    levels = to_mask.groupBy("walk_id").agg(collect_set("level").alias("levels"))
    joined = shapes.join(levels, xxhash64("shape") == col("walk_id"), "left")
    return joined.select(
        "shape",
        _apply_wildcards("shape", col("levels")).alias("branch"),
        *_COUNT_COLUMNS,
    )


def _merge_similar_branches(
    branches: DataFrame, settings: TemplateSettings, scratch: ScratchSpace
) -> DataFrame:
    """Add ``template``: either the branch itself or a wildcard pattern shared with its similar siblings.

    Labelled siblings merge if at least two are similar. An unlabelled branch is included only if all its labelled
    siblings are similar and there are at least ``min_variants`` of them. If a branch can merge at several levels, the
    level with the most labels is used, with ties going to the deepest.
    """
    siblings = _explode_segments(branches, "branch").select(
        "family", "walk_id", "level", "n_labelled", "n_bad"
    )
    n_labelled = col("n_labelled")
    pooled = col("pooled")
    labelled = siblings.filter(n_labelled > 0)
    family_stats = labelled.groupBy("family").agg(
        (F.sum("n_bad") / F.sum(n_labelled)).alias("pooled"),
        count("*").alias("n_branches"),
    )
    gap = F.abs(try_divide("n_bad", n_labelled) - pooled)
    is_similar = (gap <= settings.max_gap) & (
        n_labelled * gap * gap <= settings.max_z**2 * pooled * (1 - pooled)
    )
    similar = join_dimension(
        labelled, family_stats.filter(col("n_branches") > 1), "family"
    ).filter(is_similar)
    similar_counts = similar.groupBy("family", "pooled", "n_branches").agg(
        count("*").alias("n_alike"), F.sum(n_labelled).alias("evidence")
    )
    families = scratch.write(similar_counts.filter(col("n_alike") > 1))

    all_similar = (col("n_alike") == col("n_branches")) & (
        col("n_alike") >= settings.min_variants
    )
    eligible = join_dimension(siblings, families, "family").filter(
        when(n_labelled > 0, is_similar).otherwise(all_similar)
    )
    merge_levels = eligible.groupBy("walk_id").agg(
        max_by("level", struct("evidence", "level")).alias("level")
    )
    joined = branches.join(merge_levels, xxhash64("branch") == col("walk_id"), "left")
    return joined.select(
        "branch",
        _apply_wildcards("branch", array("level")).alias("template"),
        *_COUNT_COLUMNS,
    )
