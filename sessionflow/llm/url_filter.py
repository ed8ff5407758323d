"""Classify web pages by URL using only DataFrame operations.

Manual rules take precedence. All other pages are classified by a *path-template tree* learned from
labelled URLs, so labelling a few pages under ``shop.example/tag/*`` as bad blocks the rest.

Each host has its own tree, built one path segment at a time:

1. A segment that looks like a number, date or ID, or has low support, becomes the wildcard ``*``.
2. A branch whose bad-label rate does not differ significantly from its siblings' is also merged
   into ``*``. Their subtrees are merged too, which pools their labels at deeper levels.
3. A template's *purity* is its bad-label rate, smoothed towards the rate among its ancestors'
   other labels. Templates that reach the purity threshold are blocked.

Pages are pre-aggregated by path shape before any shuffle. All counts then use salted aggregations
and joins, so a very common host, branch or URL does not cause skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.corpus import with_input_columns
from sessionflow.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Segments that always become wildcards: short numbers and dates, long numbers, hexadecimal IDs.
_VARIABLE_SEGMENT_PATTERN = (
    r"\A[0-9][0-9._-]*(?:\.[A-Za-z]+)?\z|[0-9]{4}|\A(?=.*[0-9])[0-9A-Fa-f-]{8,}\z"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_suffix = _ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


CRAWL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class PathTreeConfig:
    """Parameters for learning and blocking path templates.

    Attributes:
        max_depth: Maximum tree depth. The remainder of a longer path is treated as one segment.
        min_support: Pages or labels a segment needs under its parent to avoid becoming a wildcard.
        z_score: A branch stays separate if a two-proportion z-test against siblings exceeds this.
        smoothing: Weight of the ancestors' bad-label rate in the purity, as a pseudo-count.
        prior: Assumed fraction of bad pages for a host before any labels are observed.
        reject_purity: Templates with at least this purity are blocked.
    """

    max_depth: int = 6
    min_support: int = 5
    z_score: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.2
    reject_purity: float = 0.7

    def __post_init__(self) -> None:
        if (
            self.max_depth < 1
            or self.smoothing <= 0
            or not 0 <= self.prior < self.reject_purity
        ):
            raise ValueError(
                "need max_depth >= 1, smoothing > 0 and 0 <= prior < reject_purity"
            )

    def smoothed(self, n_bad: Column, n_labelled: Column) -> Column:
        """Return the bad-label rate, smoothed towards the row's ``prior``."""
        return (n_bad + self.smoothing * F.col("prior")) / (n_labelled + self.smoothing)

    def stands_out(self, branch: Column, parent: Column) -> Column:
        """Check for minimum support and a bad-label rate significantly different from siblings'."""
        n_branch, n_parent, n_bad = (
            c.cast("double") for c in (branch.labelled, parent.labelled, parent.bad)
        )
        deviation = branch.bad * n_parent - n_bad * n_branch
        is_significant = n_parent * deviation**2 > self.z_score**2 * n_branch * (
            n_parent - n_branch
        ) * n_bad * (n_parent - n_bad)
        return is_significant & (
            F.greatest(branch.pages, branch.labelled) >= self.min_support
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(df: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Return each input ``row`` with ``host``, ``path``, ``segments``, ``shape`` and ``salt``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    id_columns = [name for name in df.columns if name.lower() == "page_id"]
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed_df = df.select(
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.pmod(F.xxhash64(url, *id_columns), F.lit(n_salts)).alias("salt"),
        F.struct("*").alias("row"),
    )
    raw_segments = F.array_remove(
        F.split(F.btrim("path", F.lit("/")), "/+", config.max_depth), ""
    )
    segments = F.transform(
        raw_segments,
        lambda s: F.when(s.rlike(_VARIABLE_SEGMENT_PATTERN), WILDCARD).otherwise(s),
    )
    return parsed_df.withColumn("segments", segments).withColumn(
        "shape", F.xxhash64("host", "segments")
    )


def _count_by_shape(
    pages_df: DataFrame, labels_df: DataFrame, config: PathTreeConfig
) -> DataFrame:
    """Aggregate ``_COUNT_COLUMNS`` by shape and salt, deduplicating labels by URL."""
    is_bad = F.col("bad").cast("boolean")
    deduped_labels_df = (
        labels_df.filter(F.col("url").isNotNull() & is_bad.isNotNull())
        .groupBy("url")
        .agg(F.max(is_bad).cast("int").alias("bad"))
    )
    group_columns = ["shape", "salt", "host", "segments"]
    page_counts_df = _parse_urls(pages_df, config).select(
        *group_columns, F.lit(1), F.lit(0), F.lit(0)
    )
    label_counts_df = _parse_urls(deduped_labels_df, config).select(
        *group_columns, F.lit(0), F.lit(1), "row.bad"
    )
    counts_df = page_counts_df.union(label_counts_df).toDF(
        *group_columns, *_COUNT_COLUMNS
    )
    return counts_df.groupBy(group_columns).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_totals(shapes_df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add a struct of ``_COUNT_COLUMNS`` summed over all shapes with the same ``key``."""
    partial_sums_df = shapes_df.groupBy(key, "salt").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    totals = (
        F.sum(name).over(Window.partitionBy(key)).alias(name) for name in _COUNT_COLUMNS
    )
    return shapes_df.join(
        partial_sums_df.select(key, "salt", F.struct(*totals).alias(output_column)),
        [key, "salt"],
    )


def _expand_tree_level(
    shapes_df: DataFrame, level: int, config: PathTreeConfig
) -> DataFrame:
    """Assign each shape to a child of its current ``node``, whose counts are in ``total``.

    Shapes that end at the node get a dedicated child, which is never merged.
    """
    segment = F.get("segments", level)
    parent = F.col("parent")
    total = F.col("total")
    branches_df = shapes_df.withColumnRenamed("total", "parent").withColumn(
        "branch", F.xxhash64("node", F.coalesce(segment, F.lit("")))
    )
    is_separate_branch = segment.isNull() | config.stands_out(F.col("own"), parent)
    merged_df = materialize(
        _with_totals(branches_df, "branch", "own")
        .withColumn("step", F.when(is_separate_branch, segment).otherwise(WILDCARD))
        .withColumn("template", F.concat_ws("/", "template", "step"))
        .withColumn("node", F.xxhash64("node", F.coalesce("step", F.lit(""))))
        .drop("branch", "own", "step")
    )
    # Exclude a node's own labels from its prior to avoid double counting.
    prior = config.smoothed(parent.bad - total.bad, parent.labelled - total.labelled)
    return (
        _with_totals(merged_df, "node", "total")
        .withColumn("prior", prior)
        .drop("parent")
    )


def _build_path_tree(
    pages_df: DataFrame, labels_df: DataFrame, config: PathTreeConfig
) -> DataFrame:
    """Return the leaf ``template``, ``total`` counts and ``purity`` for each shape and salt."""
    shapes_df = materialize(_count_by_shape(pages_df, labels_df, config))
    depth = shapes_df.agg(F.max(F.size("segments"))).first()[0] or 0
    root_columns = {
        "node": F.xxhash64("host"),
        "template": F.lit(""),
        "prior": F.lit(float(config.prior)),
    }
    shapes_df = _with_totals(shapes_df.withColumns(root_columns), "node", "total")
    for level in range(depth):
        shapes_df = _expand_tree_level(shapes_df, level, config)
    return shapes_df.withColumns(
        {
            "template": F.coalesce(F.nullif("template", F.lit("")), F.lit("/")),
            "purity": config.smoothed(F.col("total.bad"), F.col("total.labelled")),
        }
    )


def _template_verdict(config: PathTreeConfig) -> Column:
    return F.when(F.col("purity") >= config.reject_purity, BLOCK).otherwise(ALLOW)


def learn_path_templates(
    pages_df: DataFrame, labels_df: DataFrame, config: PathTreeConfig = PathTreeConfig()
) -> DataFrame:
    """Learn the leaf templates used by ``classify_urls`` and return them for review.

    Returns one row per ``host`` and ``template`` with counts of ``pages``, ``labelled`` URLs and
    ``bad`` URLs, plus ``purity`` and ``verdict``. Edge cases are handled as in ``classify_urls``.
    """
    with workspace(pages_df.sparkSession) as persist_result:
        leaves_df = _build_path_tree(pages_df, labels_df, config).select(
            "host", "template", "total.*", "purity"
        )
        return persist_result(leaves_df.distinct()).withColumn(
            "verdict", _template_verdict(config)
        )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: PathTreeConfig = PathTreeConfig(),
) -> DataFrame:
    """Allow or block each page by its ``url``. ``labels_df`` needs ``url`` and ``bad`` columns.

    Returns the input columns plus the URL's ``host`` (ASCII-lowercased) and ``path``, the matched
    ``rule`` (or null), the ``verdict``, and the page's ``template`` and its ``purity``.

    A null URL, or one without ``://``, gets an empty host and path. URLs may be any length. Pages
    on unlabelled hosts are allowed unless a rule blocks them. Labels containing nulls are ignored,
    and a URL with conflicting labels counts as bad. Duplicate pages are each counted and
    classified. Other columns are passed through unless an output column has the same name; they
    are shuffled once, so drop wide columns first. Empty input produces an empty result.
    """
    with workspace(pages_df.sparkSession) as persist_result:
        leaves_df = persist_result(
            _build_path_tree(pages_df, labels_df, config).select(
                "shape", "salt", "template", "purity"
            )
        )
    scored_df = (
        _parse_urls(pages_df, config)
        .join(leaves_df, ["shape", "salt"], "left")
        .withColumn("rule", _match_longest_rule(rules))
    )
    return with_input_columns(
        scored_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", _template_verdict(config)),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def label_reviewed_urls(
    pages_df: DataFrame, document_labels_df: DataFrame
) -> DataFrame:
    """Return each reviewed page's ``url``, flagged ``bad`` if its document is low-quality or toxic.

    Pages are joined to documents using the last number in the URL path as the document ID.
    """
    path = F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2)
    doc_id = F.regexp_extract(path, r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1).try_cast(
        "long"
    )
    url_doc_ids_df = pages_df.select("url", doc_id.alias("doc_id")).distinct()
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    reviews_df = document_labels_df.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    # The rebalance hints let AQE split skewed join partitions when many URLs share a document ID.
    return (
        url_doc_ids_df.hint("rebalance")
        .join(reviews_df.hint("rebalance"), "doc_id")
        .select("url", "bad")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict based on the crawl rules or its path template."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels_df = label_reviewed_urls(
        pages_df, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return classify_urls(pages_df, labels_df, CRAWL_RULES).drop("url")
