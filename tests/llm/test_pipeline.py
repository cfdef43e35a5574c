import random

import pytest

import corpus_pipeline
from skyledger.llm.__main__ import REPORTS, main
from skyledger.scratch import materialize
from tests.builders import make_df
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def test_each_stage_drops_only_its_target_document(spark, data_dir):
    rng = random.Random(22)
    clean_rows = [
        (n, f"{generate_text(rng, 40, lang)}\n{generate_text(rng, 40, lang)}", lang)
        for n, lang in enumerate(15 * ["aa", "bb"])
    ]
    benchmark_text = generate_text(rng, 15)
    unique_line = generate_text(rng, 30)
    dirty_rows = [
        (100, "12 34", "aa"),
        (101, clean_rows[0][1], "aa"),
        (102, f"{clean_rows[2][1].splitlines()[0]} more\n{unique_line}", "aa"),
        (103, clean_rows[4][1].replace("\n", " "), "aa"),
        (104, f"{generate_text(rng, 30)} {benchmark_text}", "aa"),
    ]
    docs = documents(spark, clean_rows + dirty_rows)
    input_dir = data_dir(
        documents=docs,
        benchmark=make_df(spark, "item_id BIGINT, text STRING", (1, benchmark_text)),
    )
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [100, 101, 103, 104]):
        output_df = materialize(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes
        assert to_sorted_rows(output_df, "doc_id") == to_sorted_rows(
            docs.filter(docs.doc_id != dropped_id), "doc_id"
        )
        docs = output_df
    assert set(to_sorted_rows(docs, "text", "n_chars")) == {
        (text, len(text)) for text in [unique_line, *(row[1] for row in clean_rows)]
    }
    assert to_sorted_rows(
        corpus_pipeline.run(spark, input_dir), "doc_id"
    ) == to_sorted_rows(docs, "doc_id")


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 10),
        ("line_dedup", 14),
        ("simhash_near_dedup", 10),
        ("decontamination", 13),
        ("packing", 14),
    ],
)
def test_stage_handles_edge_case_rows(spark, data_dir, name, n_rows):
    input_dir = data_dir(
        benchmark=make_df(
            spark, "item_id BIGINT, text STRING", (None, None), (1, "one")
        )
    )
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        documents(spark, [(*row, "aa") for row in make_edge_case_rows()]),
        input_dir,
    )
    assert (
        len(
            (
                output_df.filter("piece = 0") if name == "packing" else output_df
            ).collect()
        )
        == n_rows
    )


@pytest.mark.parametrize("query", [*REPORTS.values(), corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, data_dir, query):
    input_dir = data_dir(
        documents=documents(spark, []),
        benchmark=make_df(spark, "item_id BIGINT, text STRING"),
        pages=make_df(spark, "page_id BIGINT, url STRING"),
        labels=make_df(spark, "doc_id BIGINT, quality INT, toxic INT"),
    )
    assert query(spark, input_dir).collect() == []


def test_cli_writes_report(spark, data_dir, tmp_path):
    main(
        [
            "license_report",
            data_dir(documents=documents(spark, [(1, "All rights reserved.")])),
            f"{tmp_path}/out",
        ]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "labels"
    ) == [(1, "reserved")]
