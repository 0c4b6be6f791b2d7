"""Tests that the CLI writes a job's result and never overwrites existing output."""

from __future__ import annotations

import pytest

from ridelake.llm.cli import main
from ridelake.llm.queries import nearest_vectors
from tests.builders import read_data_files, write_files
from tests.comparison import collect_sorted_rows


def test_writes_complete_job_result(spark, data_dir, tmp_path):
    main(
        argv=["nearest_vectors", "--data", data_dir, "--output", f"{tmp_path}/nearest"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/nearest")
    ) == collect_sorted_rows(nearest_vectors(spark, data_dir))


def test_rejects_existing_output_before_reading_input(spark, tmp_path, capsys):
    output = write_files(tmp_path, {"earlier.parquet": "kept"})
    with pytest.raises(SystemExit):
        main(
            argv=["simhash_groups", "--data", f"{tmp_path}/absent", "--output", output]
        )
    assert "exists already" in capsys.readouterr().err
    assert read_data_files(output) == {"earlier.parquet": b"kept"}
