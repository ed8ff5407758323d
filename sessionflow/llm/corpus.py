"""Document model and span removal shared by the operators in this package.

The input is any DataFrame with an integer ``doc_id`` column and a string ``text`` column.

- Null text is treated as empty. Texts are never truncated.
- A document is identified by its id and text. Rows that match on both are the same document, and
  each receives that document's result. Rows that share only the id are different documents.
- Documents are ordered by id, nulls last. Ties are broken by a hash of the text.
- Other columns may have any name and contain nulls. When an operator returns the input columns, a
  result column replaces the input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sessionflow.llm import arrays

# Composite key that identifies a document. In this order, it is also the corpus sort key.
DOCUMENT_KEY_COLUMNS = ["rank", "key"]

_MAX_RANK = 2**63 - 1
_REMOVED_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "kept_bytes": pa.binary(), "removed": _REMOVED_SPANS_TYPE}
)


def prepare_corpus(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, ``DOCUMENT_KEY_COLUMNS`` and any ``extra_cols``.

    The original columns are nested in a trailing ``row`` struct to avoid name collisions with
    intermediate columns. Spark prunes the struct wherever it is unused.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(doc_id, text).alias("key"),
        *extra_cols,
        F.struct("*").alias("row"),
    )


def with_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns from ``row`` in order, overwriting or appending ``results``."""
    columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def _remove_text_spans(data: bytes, packed_spans: np.ndarray) -> tuple:
    starts, max_stops = packed_spans >> 32, np.maximum.accumulate(
        packed_spans & 0xFFFFFFFF
    )
    has_gap = starts[1:] > max_stops[:-1]
    starts, stops = (
        starts[np.append(True, has_gap)].tolist(),
        max_stops[np.append(has_gap, True)].tolist(),
    )
    retained_segments = [
        data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])
    ]
    text = "".join(segment.decode(errors="ignore") for segment in retained_segments)
    return text, b"".join(retained_segments), list(zip(starts, stops))


def _remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    packed_spans, offsets = arrays.flatten_lists(spans)
    packed_spans = packed_spans.to_numpy()
    results = [
        (
            _remove_text_spans(text.as_py(), packed_spans[start:stop])
            if stop > start
            else None
        )
        for text, start, stop in zip(texts, offsets, offsets[1:])
    ]
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte ranges, which may overlap, from UTF-8 texts.

    ``spans`` has the document key columns, ``start`` and ``stop``. Returns the input columns with:

    - ``text``: the remaining text, excluding any character split by a span boundary. Unchanged if
      the document has no spans, so nulls are preserved.
    - ``kept_bytes``: the exact remaining bytes.
    - ``removed``: the merged removed ranges, as ``start`` and ``stop`` offsets into the original.
    - ``n_bytes`` and ``n_removed``: the original and removed byte counts.
    """
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")
    spans_by_doc = spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(packed_span)).alias("spans")
    )
    original_bytes = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    bytes_to_edit = F.when(F.col("spans").isNotNull(), original_bytes)
    # The rebalance hint lets AQE split join partitions skewed by heavily duplicated rows.
    edited_docs = (
        prepare_corpus(docs)
        .join(spans_by_doc.hint("rebalance"), DOCUMENT_KEY_COLUMNS, "left")
        .withColumn(
            "cut",
            F.arrow_udf(_remove_batch_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
                bytes_to_edit, "spans"
            ),
        )
    )
    kept_bytes = F.coalesce("cut.kept_bytes", original_bytes)
    return with_input_columns(
        edited_docs,
        text=F.coalesce("cut.text", "row.text"),
        kept_bytes=kept_bytes,
        removed=F.coalesce(
            "cut.removed", F.array().cast(from_arrow_type(_REMOVED_SPANS_TYPE))
        ),
        n_bytes=F.octet_length(original_bytes).cast("long"),
        n_removed=(F.octet_length(original_bytes) - F.octet_length(kept_bytes)).cast(
            "long"
        ),
    )
