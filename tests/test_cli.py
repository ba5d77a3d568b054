"""Tests that the CLI dispatches to jobs and exposes their parameters as options."""

import pyarrow.parquet as pq
import pytest

from rxscreen.cli import discover_jobs, main
from rxscreen.sources.layouts import EXCLUSIONS
from rxscreen.sources.store import Store
from tests.builders import write_source

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_parses_typed_option_and_writes_result(tiny_data, tmp_path):
    result_dir = tmp_path / "result"
    main(
        [
            "claims_preview",
            "--data-dir",
            tiny_data,
            "--n",
            "3",
            "--result-dir",
            str(result_dir),
        ]
    )
    assert pq.read_table(result_dir).num_rows == 3


def test_rerun_overwrites_stored_table(spark, tiny_data, tmp_path, capsys):
    for _ in range(2):
        main(
            [
                "labelled_providers",
                "--data-dir",
                tiny_data,
                "--output-dir",
                str(tmp_path),
            ]
        )
    stored_df = Store(spark, tmp_path).read("labelled_providers")
    assert stored_df.count() == stored_df.select("npi").distinct().count() > 0
    assert "is_fraud" in capsys.readouterr().out


def test_missing_column_exits_with_clear_error(tmp_path, capsys):
    write_source(tmp_path / "claims.parquet", EXCLUSIONS, [])
    with pytest.raises(SystemExit, match="1"):
        main(["provider_profiles", "--data-dir", str(tmp_path)])
    assert "Source 'claims' lacks the column(s) line_no" in capsys.readouterr().err
