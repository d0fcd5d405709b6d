"""Test the five-stage pipeline. The documents, benchmark item and password are synthetic."""

import numpy as np

import corpus_pipeline
from tests.llm.samples import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.__main__ import main
from tillbook.llm.tokens import TOKEN_ID_DTYPE
from tillbook.scratch import stage

ITEM = generate_text("item", 40)


def tables(spark, input_dir, docs) -> str:
    docs.write.parquet(str(input_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    texts = {n: generate_text(n, 150) for n in range(10)}
    texts |= {
        10: "1 2 3",
        11: replace_random_words(texts[0], 1, 0),
        12: f"{generate_text(12, 90)} {ITEM}",
    }
    texts |= {13: f"{generate_text(13, 90)} password=madeup123"}
    rows = [
        (doc_id, text, "aa") for doc_id, text in texts.items()
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(corpus(spark, rows))
    input_dir = tables(spark, tmp_path, docs)
    columns = docs.columns
    dropped_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, input_dir))
        assert docs.columns == columns
        dropped_ids.append(
            texts.keys() - {row.doc_id for row in docs.select("doc_id").collect()}
        )
    assert dropped_ids == [{10}, {10, 11}, {10, 11, 12}, {10, 11, 12}]
    assert docs.filter("doc_id = 1007").count() == 1

    pieces = (
        corpus_pipeline.pack(spark, docs, input_dir)
        .filter("doc_id = 13")
        .orderBy("start")
    )
    ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces.collect()), TOKEN_ID_DTYPE
    )
    assert ids.tolist() == [*plain_ids(f"{generate_text(13, 90)} [REDACTED]"), 0]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, tables(spark, tmp_path, corpus(spark, []))
    ).isEmpty()


def test_cli_runs_single_job_by_name(spark, tmp_path):
    input_dir = tables(spark, tmp_path, corpus(spark, [(1, ITEM)]))
    main(["contaminated_documents", input_dir, str(tmp_path / "flags")])
    assert spark.read.parquet(str(tmp_path / "flags")).first().item_ids == [1]
