import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from deskspark.llm import queries
from deskspark.operators.staging import materialize
from deskspark.sources.tables import create_local_df
from tests.llm.corpus import documents, make_text
from tests.support import column, collect_records


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Return a data directory with one benchmark item and labels for 100 documents, every fifth marked toxic."""
    labels_df = create_local_df(
        spark, [(n, int(n % 5 == 0)) for n in range(100)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    create_local_df(
        spark, [(0, make_text(500, 30))], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, library_encode):
    # The insult and the password are synthetic test data.
    texts = [make_text(n, 60) + " grumblo" * 2 * (n % 5 == 0) for n in range(101)]
    texts += [
        texts[1],
        f"{make_text(200, 40)} {make_text(500, 30)}",
        "my password=opensesame ok",
        None,
        "",
        make_text(201, 60_000),
    ]
    docs_df = documents(spark, [*texts, texts[2]], [*range(len(texts)), 2]).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    expected_dtypes, expected_ids = docs_df.dtypes, set(range(len(texts)))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 101, 5), [101, 105], [102], []]
    ):
        docs_df, expected_ids = materialize(
            stage(spark, docs_df, folder)
        ), expected_ids - set(dropped_ids)
        assert docs_df.dtypes == expected_dtypes
        assert set(column(docs_df, "doc_id")) == expected_ids

    texts[103] = "my password=[SECRET] ok"
    assert docs_df.where("doc_id = 103").select("text", "n_chars").first() == (
        texts[103],
        len(texts[103]),
    )
    encoded_rows = collect_records(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder), "doc_id"
    )
    assert [row["token_ids"] for row in encoded_rows] == [
        library_encode(texts[n] or "") for n in sorted(expected_ids)
    ]


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize(
    "job", [queries.document_licenses, queries.shard_manifest, queries.secret_findings]
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(
    spark, data_root, monkeypatch, capsys, job
):
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or original_parquet(writer, path),
    )
    job(spark, str(data_root / "sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
