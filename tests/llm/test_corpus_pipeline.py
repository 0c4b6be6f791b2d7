"""Tests that each pipeline stage removes exactly the expected documents. Toxic samples are synthetic."""

from __future__ import annotations

import corpus_pipeline
from ridelake.llm.corpus import read_table
from ridelake.operators.frames import create_local_df
from ridelake.workspace import store
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, generate_text, with_conflicting_columns


def write_folder(spark, folder, rows, labels):
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "score", "fingerprint", "length"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_retains_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 120)) for n in range(120)] + [
        (150, generate_text(150, 9000), None, None)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[-1][1] + " Again.", None, None),
        clean[5],
    ]
    toxic = [
        (300 + n, generate_text(300 + n, 120) + " you stupid idiot.") for n in range(40)
    ]
    low_quality = [
        (400, None),
        (401, ""),
        (402, "too short"),
        (403, "spam " * 99),
        (404, generate_text(404, 120).replace(" ", "## ")),
    ]
    labels = [(row[0], int(row in toxic)) for row in clean[:90] + toxic[:30]]
    folder = write_folder(
        spark, tmp_path, clean + duplicates + toxic + low_quality, labels
    )

    docs = original = read_table(spark, folder, "documents")
    *filters, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters, [clean + duplicates + toxic, clean + duplicates, clean], strict=True
    ):
        docs = store(stage(spark, docs, folder), name)
        assert docs.dtypes == original.dtypes
        assert collect_sorted_rows(docs, "doc_id", "text") == sorted(
            row[:2] for row in expected
        )
    assert collect_sorted_rows(
        packing_stage(spark, docs, folder).filter("piece = 0"), "doc_id"
    ) == [row[:1] for row in clean]


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).collect()
        == []
    )


def test_training_sequences_match_packing_plan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    folder = write_folder(
        spark, tmp_path, [(n, generate_text(n, 300 * n)) for n in range(10)], []
    )
    sequences = corpus_pipeline.training_sequences(spark, folder).selectExpr(
        "sequence_id", "ids", "inline(pieces)"
    )
    actual = sequences.selectExpr(
        "sequence_id",
        "offset",
        "doc_id",
        "crc32(substring(ids, 4 * offset + 1, 4 * length))",
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        corpus_pipeline.run(spark, folder),
        "sequence_id",
        "offset",
        "doc_id",
        "ids_crc32",
    )
