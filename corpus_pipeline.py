"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the expensive joins. Each stage is checkpointed to
Parquet and read back by the next, so losing an executor recomputes at most part of one stage.

All stages except the last preserve the input columns, regardless of their names, and update
``n_chars``. They drop documents with no remaining words, including null and empty texts, and never
truncate long texts. Null ids sort last, ties on id are broken by a hash, duplicate rows count as
one document, and empty input produces empty output. The last stage packs every input document and
returns one row per packed chunk, without passing through the other input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.corpus import with_input_columns
from sessionflow.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from sessionflow.llm.line_templates import drop_template_lines
from sessionflow.llm.quality_rules import apply_quality_rules
from sessionflow.llm.suffix_dedup import remove_repeated_strings
from sessionflow.llm.training_tokens import DocumentTokenizer, pack_documents
from sessionflow.scratch import workspace
from sessionflow.session import create_session


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the input columns in a struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _restore_input_columns(df: DataFrame) -> DataFrame:
    """Restore the nested input columns with the updated text, dropping blank documents."""
    updates = {"text": F.col("text")}
    if "n_chars" in (input_schema := df.schema["row"].dataType).names:
        updates["n_chars"] = F.length("text").cast(input_schema["n_chars"].dataType)
    return with_input_columns(df.filter(F.col("text").rlike(r"\S")), **updates)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return _restore_input_columns(
        apply_quality_rules(_nest_input_columns(docs)).filter(F.col("kept"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, except in the first document that contains it.

    Duplicate documents are still present at this stage. They keep the lines they share with the
    original so that the next stage can detect them and drop them entirely.
    """
    return _restore_input_columns(
        drop_template_lines(
            _nest_input_columns(docs), keep_first=True, spare_copies=True
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, and deduplicate identical rows."""
    return _restore_input_columns(
        drop_near_duplicates(
            _nest_input_columns(docs), SimilarityConfig(words=5, threshold=0.8)
        )
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence."""
    return _restore_input_columns(
        remove_repeated_strings(_nest_input_columns(docs), min_bytes=100)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences of at most 4,096 tokens.

    Null or empty text yields only the EOS token, and long text is split into chunks. Null ids and
    duplicate rows are packed like any other row, and empty input produces empty output.
    """
    chunks = pack_documents(docs, DocumentTokenizer.load(spark), capacity=4096)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = STAGES
    with workspace(spark) as checkpoint_result:
        for _, stage in cleaning_stages:
            with workspace(spark) as checkpoint_stage:
                docs = checkpoint_stage(stage(spark, docs, sf_dir))
        return checkpoint_result(packing_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
