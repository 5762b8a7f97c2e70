"""End-to-end tests of the corpus pipeline, where each stage reads the previous one's output. Documents are synthetic."""

import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, test_docs: list[tuple]) -> None:
    """Write the corpus tables with `test_docs` plus labelled high-quality (IDs 100+) and low-quality (200+) documents."""
    high_quality = [(100 + n, prose(100 + n)) for n in range(30)] + [
        (130, ""),
        (131, " "),
    ]
    low_quality = [(200 + n, prose(200 + n).replace(" ", " | ")) for n in range(30)]
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in test_docs + high_quality + low_quality
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [(*row[:4], row[4] or None) for row in rows])
    extra_columns = {
        name: F.lit("mine")
        for name in ("row", "score", "n_removed_lines", "kept", "n_hit", "token_ids")
    }
    docs.withColumns(extra_columns).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, _ in high_quality + low_quality
    ]
    table(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, prose(50, 15))]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, tmp_path, output, library
):
    passage, original = prose(40), prose(1, 200)
    test_docs = [
        (1, f"{original}\n{passage}"),
        (2, f"{prose(2)}\n{passage}\n{prose(3)}"),
        (3, f"{original}\n{passage}"),
        (4, f"{original} More.\n{passage} More."),
        (5, f"{prose(5)} {prose(50, 15)}"),
        (6, prose(6).replace(" ", " | ")),
        (7, prose(7)),
        (7, prose(7)),
        (8, None),
        (None, prose(9)),
    ]
    write_corpus(spark, tmp_path, test_docs)
    result_df = corpus_pipeline.run(spark, str(tmp_path), output)

    previous_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{output}/{name}")
        assert stage_df.dtypes == previous_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in stage_df.collect()}
        )
        previous_df = stage_df
    assert dropped_ids == [{6, *range(200, 230)}, {3}, {4}, {5}]

    docs_by_id = {row.doc_id: row for row in previous_df.collect()}
    assert docs_by_id[1].text == test_docs[0][1]
    assert (docs_by_id[2].text, docs_by_id[2].n_chars) == (
        f"{prose(2)}\n{prose(3)}",
        len(docs_by_id[2].text),
    )
    assert result_df.count() == len(docs_by_id)
    for row in result_df.collect():
        assert row.token_ids == library.encode(
            docs_by_id[row.doc_id].text or "", add_bos=True, add_eos=True
        )
        assert row.is_lossless and row.n_tokens == len(row.token_ids)


def test_all_stages_handle_edge_case_texts(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    quality_rows, *intermediate_results, token_rows = (
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert set(quality_rows) <= set(docs.collect())
    assert [sorted(rows) for rows in intermediate_results] == [docs.collect()] * 3
    assert [row.doc_id for row in token_rows if not row.is_lossless] == [
        EDGE_CASE_TEXTS.index("▁mark ▁ inside▁")
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path, corpus_dir):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{corpus_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
