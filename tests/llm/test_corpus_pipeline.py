import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sessionflow.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table


def test_each_stage_applies_and_preserves_clean_documents(spark, library_ids):
    passage = generate_text(50, 54)
    original = generate_text(51, 200)
    rows = [(n, f"{generate_text(n, 40)}\nPage {n} of 6.") for n in range(6)]
    rows += [
        (10, "BUY | NOW | " * 20),
        (11, generate_text(11, 60) + "\nHome | News | Shop"),
    ]
    rows += [(20, original), (21, original + " Extra."), (22, original)]
    rows += [
        (30, f"{generate_text(30, 90)} {passage}"),
        (31, f"{passage}\n{generate_text(31, 90)}"),
        *EDGE_CASE_ROWS,
    ]
    docs = table(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        output_rows = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert all(
            row.n_chars == len(row.text) and row["kept"] == "kept"
            for row in output_rows
        )
        stage_outputs.append({row.doc_id: row.text for row in output_rows})
    after_quality, after_line_dedup, after_near_dedup, after_passage_dedup = (
        stage_outputs
    )

    assert not {10, 900, 901, 902, 903} & after_quality.keys() and after_quality[
        11
    ] == generate_text(11, 60)
    assert [after_line_dedup[n] for n in range(6)] == [
        rows[0][1],
        *(generate_text(n, 40) for n in range(1, 6)),
    ]
    assert after_line_dedup.keys() - after_near_dedup.keys() == {21, 22, None}
    assert [row.doc_id for row in output_rows].count(905) == 1
    assert after_passage_dedup[31] == "\n" + generate_text(31, 90)
    assert all(after_passage_dedup[n] == dict(rows)[n] for n in (20, 30, 905, 2**62))

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sum(row.length for row in chunks) == sum(
        len(library_ids(row.text)) for row in output_rows
    )
    checksum = zlib.crc32(np.array(library_ids(original), "<u4"))
    assert [row.ids_crc32 for row in chunks if row.doc_id == 20] == [checksum]


def test_full_pipeline_keeps_one_near_duplicate_and_no_fragments(
    spark, library_ids, tmp_path
):
    shared_text = "\n".join(generate_text(n, 60) for n in range(70, 74))
    rows = [(n, f"{shared_text}\n{generate_text(n, 12)}") for n in range(8)]
    rows += [(n, generate_text(n, 80)) for n in range(8, 12)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in chunks} == {
        doc_id: library_ids(text) for doc_id, text in [rows[0], *rows[8:]]
    }


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
