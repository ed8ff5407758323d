"""Remove boilerplate lines by mining line templates, using only DataFrame operations.

Lines are parsed like log messages in a fixed-depth template tree (He, Zhu, Zheng and Lyu,
"Drain"). Tokens containing a digit, email addresses and URLs are masked as variables first. Each
line is then routed to a leaf by its token count and leading tokens, and templates are extracted
from the lines in each leaf.

An online parser does this line by line, so its result depends on input order. Here a token's
*support* is the number of documents in the leaf that have it at that position. The top
``agreement`` fraction of a line's tokens by support are constants, as is any other token with at
least half the minimum support among them. The rest are variable fields.

All counts are partially aggregated before the shuffle. Where they are joined back, a ``rebalance``
hint lets adaptive query execution split partitions skewed by a hot leaf, token or template. Full
texts are shuffled only once, to join them with the line numbers to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    prepare_corpus,
    with_input_columns,
)
from sessionflow.scratch import materialize, workspace

WILDCARD = "<*>"
_VARIABLE_TOKEN_PATTERN = r"[0-9]|.@.|://"
# The bitmap of frequent leaves has 2**_BITMAP_BITS 64-bit words, regardless of corpus size.
_BITMAP_BITS = 18
# A document is a near duplicate if it would lose more than _COPY_LOSS of its text and the overlap
# with its original exceeds _COPY_OVERLAP of both texts.
_COPY_LOSS, _COPY_OVERLAP = 0.5, 0.2
# The document key plus the text size in bytes.
_KEY_AND_SIZE_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "size"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Tree depth (``leading_tokens``) and thresholds for classifying a template as boilerplate."""

    leading_tokens: int = 2
    agreement: float = 0.7
    min_documents: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.agreement <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "need leading_tokens >= 0, agreement in (0, 1], min_documents >= 2"
            )


def _tokens(line: Column) -> Column:
    for whitespace in "\t\r":
        line = F.replace(line, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _mask_variable_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _route_lines_to_leaves(corpus: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each non-blank ``line`` with its document key, line number and ``leaf``."""
    prefix_tokens = [
        _mask_variable_token(F.get("tokens", position))
        for position in range(config.leading_tokens)
    ]
    return (
        corpus.withColumn("size", F.octet_length("text"))
        .select(
            *_KEY_AND_SIZE_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(r"[^ \t\r]"))
        .withColumn("tokens", _tokens(F.col("line")))
        .select(
            *_KEY_AND_SIZE_COLUMNS,
            "line_no",
            "line",
            F.xxhash64(F.size("tokens"), *prefix_tokens).alias("leaf"),
        )
    )


def _prefilter_by_leaf_bitmap(leaves: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to those in ``leaves``, allowing a few false positives.

    Broadcasts a fixed-size bitmap to avoid shuffling the lines.
    """
    word_index = F.shiftrightunsigned("leaf", 64 - _BITMAP_BITS).alias("word")
    bit_index = F.col("leaf").bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = leaves.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    lines_with_bits = lines.select("*", word_index).join(F.broadcast(bitmap), "word")
    return lines_with_bits.filter(F.bit_get("bits", bit_index) == 1).drop(
        "word", "bits"
    )


def _find_candidate_lines(
    corpus: DataFrame, config: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the lines whose leaf could hold a recurring template, and ``tokens`` per ``wording``.

    ``wording`` is the hash of a whitespace-normalised line.
    """
    routed_lines = _route_lines_to_leaves(corpus, config)
    frequent_leaves = materialize(
        routed_lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= config.min_documents)
    )
    lines = materialize(
        _prefilter_by_leaf_bitmap(frequent_leaves, routed_lines)
        .withColumn("bytes", F.octet_length("line"))
        .withColumn("line", F.array_join(_tokens(F.col("line")), " "))
        .withColumn("wording", F.xxhash64("line"))
    )
    distinct_lines = materialize(
        lines.select("leaf", "wording", *DOCUMENT_KEY_COLUMNS)
        .distinct()
        .groupBy("leaf", "wording")
        .agg(F.count("*").alias("documents"))
        .join(frequent_leaves.hint("rebalance"), "leaf")
        .join(lines.select("wording", "line").distinct(), "wording")
        .withColumn("tokens", F.transform(F.split("line", " "), _mask_variable_token))
        .select("leaf", "wording", "documents", "tokens")
    )
    return lines, distinct_lines


def _extract_templates(
    distinct_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the ``template`` of each distinct line that has enough high-support tokens."""
    fields = (
        distinct_lines.withColumn("size", F.size("tokens"))
        .select("*", F.posexplode("tokens").alias("position", "token"))
        .withColumn("field", F.xxhash64("leaf", "position", "token"))
    )
    support = (
        fields.groupBy("field")
        .agg(F.sum("documents").alias("support"))
        .filter(F.col("support") >= config.min_documents)
    )
    supported_fields = (
        fields.join(support.hint("rebalance"), "field")
        .groupBy("wording", "size")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "token", "support"))
            ).alias("fields")
        )
    )
    min_constants = F.ceil(
        F.col("size") * F.lit(config.agreement).cast("decimal(7, 6)")
    ).cast("int")
    # Exploding a slice of at most one element drops lines with too few supported tokens, and
    # evaluates the cutoff only once for the rest.
    cutoff_support = F.explode(
        F.slice(F.sort_array("fields.support", asc=False), min_constants, 1)
    )
    constants = F.filter(
        "fields", lambda field: 2 * field["support"] >= F.col("weakest")
    )
    positions = F.col("constants.position")
    wildcard_runs = F.zip_with(
        F.array_append(positions, F.col("size")),
        F.array_prepend(positions, -1),
        lambda position, previous: F.array_repeat(
            F.lit(WILDCARD), position - previous - 1
        ),
    )
    tokens = F.zip_with(
        wildcard_runs, "constants.token", lambda run, token: F.array_append(run, token)
    )
    return (
        supported_fields.withColumn("weakest", cutoff_support)
        .withColumn("constants", constants)
        .select("wording", F.array_join(F.flatten(tokens), " ").alias("template"))
        .withColumn("template_id", F.xxhash64("template"))
    )


def _mine_templates(
    corpus: DataFrame, config: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return templates by ``wording``, the lines matching them, and recurring-template stats."""
    lines, distinct_lines = _find_candidate_lines(corpus, config)
    templates = materialize(_extract_templates(distinct_lines, config))
    parsed_lines = materialize(
        lines.join(templates, "wording").select(
            "template_id", *_KEY_AND_SIZE_COLUMNS, "line_no", "bytes"
        )
    )
    recurring_templates = (
        parsed_lines.select("template_id", *_KEY_AND_SIZE_COLUMNS)
        .distinct()
        .groupBy("template_id")
        .agg(
            F.count("*").alias("n_documents"),
            F.min(F.struct(*_KEY_AND_SIZE_COLUMNS)).alias("first"),
        )
        .filter(F.col("n_documents") >= config.min_documents)
    )
    return templates, parsed_lines, recurring_templates


def _exempt_near_duplicates(boilerplate: DataFrame) -> DataFrame:
    """Exclude the lines of near duplicates from ``boilerplate``.

    Lines whose template predates the original document are still removed, as in the original.
    """
    doc_window = Window.partitionBy(DOCUMENT_KEY_COLUMNS)
    source_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "first")
    is_original = (F.col("lost") > _COPY_LOSS * F.col("size")) & (
        F.sum("bytes").over(source_window)
        > _COPY_OVERLAP * F.greatest("size", "first.size")
    )
    return (
        boilerplate.select(*_KEY_AND_SIZE_COLUMNS, "line_no", "bytes", "first")
        .distinct()
        .withColumn("lost", F.sum("bytes").over(doc_window))
        .withColumn("original", F.when(is_original, F.col("first")))
        .withColumn("original", F.min("original").over(doc_window))
        .filter(F.col("original").isNull() | (F.col("first") < F.col("original")))
    )


def find_recurring_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` would drop, with its ``n_documents``.

    Null and empty texts have no lines, and long texts are not truncated. Duplicate rows count as
    one document; rows that share only an id, null or not, count separately. Other columns are
    ignored, and empty input gives an empty result.
    """
    with workspace(docs.sparkSession) as persist_result:
        templates, _, recurring_templates = _mine_templates(
            prepare_corpus(docs), config
        )
        template_lookup = templates.select("template_id", "template").distinct()
        return persist_result(
            template_lookup.join(recurring_templates, "template_id").select(
                "template", "n_documents"
            )
        )


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove the lines whose template occurs in at least ``config.min_documents`` documents.

    With ``keep_first``, the first of those documents keeps its lines, so one copy of a heavily
    duplicated text is retained. Use ``spare_copies`` if near duplicates are removed downstream,
    since a copy stripped of most of its text would no longer be detected. A document that would
    lose more than half of its text then keeps the lines first seen in an earlier document, if they
    make up a fifth of both texts, along with all lines first seen after that document.

    Returns the input columns with the updated ``text``, ``removed_lines`` (zero-based line numbers)
    and ``n_removed_lines``. Blank lines, and therefore null and empty texts, are unchanged. Lines
    may be of any length. Repeats within a document and duplicate rows count as one document. Null
    ids sort last, and ties on id are broken by a hash. Other columns are passed through, and empty
    input gives an empty result.
    """
    corpus = prepare_corpus(docs)
    with workspace(docs.sparkSession) as persist_result:
        _, parsed_lines, recurring_templates = _mine_templates(corpus, config)
        boilerplate = parsed_lines.join(
            recurring_templates.hint("rebalance"), "template_id"
        )
        if keep_first:
            boilerplate = boilerplate.filter(
                F.struct(*_KEY_AND_SIZE_COLUMNS) != F.col("first")
            )
        if spare_copies:
            boilerplate = _exempt_near_duplicates(boilerplate)
        line_numbers = F.sort_array(F.collect_set("line_no"))
        lines_to_drop = persist_result(
            boilerplate.groupBy(DOCUMENT_KEY_COLUMNS).agg(line_numbers.alias("dropped"))
        )

    # This side grows with the corpus, so never broadcast it. A hash join avoids sorting the texts.
    lines_to_drop = lines_to_drop.hint("shuffle_hash")
    lines = F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n"))
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.get("lines", line_no)),
        "\n",
    )
    removed_line_numbers = F.coalesce("dropped", F.array().cast("array<int>"))
    return with_input_columns(
        corpus.join(lines_to_drop, DOCUMENT_KEY_COLUMNS, "left").withColumn(
            "lines", lines
        ),
        text=F.coalesce(text, "row.text"),
        removed_lines=removed_line_numbers,
        n_removed_lines=F.size(removed_line_numbers).cast("long"),
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from all but the first document that contains it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_template_lines(docs)
