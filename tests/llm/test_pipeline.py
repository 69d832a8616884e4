import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    normalize_rows,
)

BENCHMARK_ITEM = generate_text("item", 40)


def write_data_folder(spark, tmp_path, rows):
    make_documents_df(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, encode):
    # The name and email address are fictitious.
    pii_text = f"{generate_text(4)} Write to Mary Quill at mq@example.org."
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1)),
        (2, generate_text(1).capitalize()),
        (3, f"{generate_text(3)} {BENCHMARK_ITEM}"),
        (4, pii_text),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows)
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_per_stage = [[1, 2, 3, 107], [1, 3], [1], [1]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == original_df.dtypes
        assert normalize_rows(docs_df.select("doc_id")) == normalize_rows(
            zip([*expected_ids, 4, 105, None, 106, 106, 107])
        )

    final_rows = docs_df.collect()
    assert all(
        row.n_chars == len(row.text)
        and "Quill" not in row.text
        and "mq@" not in row.text
        for row in final_rows
    )
    first_pieces = corpus_pipeline.run(spark, data_dir).where("piece = 0").collect()
    actual = (
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in first_pieces
    )
    assert normalize_rows(actual) == normalize_rows(
        (row.doc_id, [*encode(row.text), 0][:2048]) for row in final_rows
    )


def test_handles_empty_input(spark, tmp_path):
    corpus_pipeline.main(
        [write_data_folder(spark, tmp_path, []), str(tmp_path / "sequences")], spark
    )
    assert (
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("sequence_id", "ids")
        .collect()
        == []
    )
