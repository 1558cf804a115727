"""Test the corpus pipeline end to end on synthetic cases and empty input."""

import pandas as pd

import corpus_pipeline
from loanlens.llm.corpus import BENCHMARK, DOCUMENTS
from loanlens.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = create_local_df(spark, [(1, generate_text(900, 30))], BENCHMARK)
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = [(i, generate_text(i, 200, 40)) for i in range(60)]
    low_quality = [
        (100 + i, generate_text(100 + i, 150).upper().replace(" ", "!! "))
        for i in range(10)
    ]
    overlapping = [
        (200, clean[0][1]),
        (201, f"{generate_text(201, 100)}\n{clean[1][1].splitlines()[0]}"),
        (202, clean[2][1].replace("\n", " ")),
        (203, f"{generate_text(203, 100)} {generate_text(900, 30)}"),
        (204, clean[3][1]),
    ]
    docs = create_documents_df(
        spark, clean + low_quality + overlapping + EDGE_CASE_ROWS
    ).selectExpr("*", "0L AS n_chars")
    data_dir = write_benchmark(spark, tmp_path)
    columns = docs.columns
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids[name] = {
            row[0]
            for row in input_docs[["doc_id"]].subtract(docs[["doc_id"]]).collect()
        }
    assert dropped_ids == {
        "quality_classifier": {*range(100, 110), 9001, 9002, 9003},
        "line_dedup": set(),
        "near_dedup": {202, 204},
        "decontamination": {203},
        "packing": set(),
    }
    decontaminated = pd.read_parquet(tmp_path / "decontamination").set_index("doc_id")
    assert decontaminated.index.is_unique and decontaminated.text[200] == ""
    assert decontaminated.loc[201, ["text", "n_chars"]].tolist() == [
        generate_text(201, 100),
        len(generate_text(201, 100)),
    ]


def test_empty_corpus(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run_pipeline(spark, write_benchmark(spark, tmp_path)).collect()
        == []
    )
