from datetime import datetime

import pytest

from jotflow import Settings, cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_settings_to_job(spark, sample_dir, tmp_path):
    args = [
        "--data",
        sample_dir,
        "--output",
        str(tmp_path / "job"),
        "--save",
        str(tmp_path / "result"),
    ]
    assert cli.main(["retention_by_age", *args, "--run-time", "2030-01-01"]) == 0
    assert (tmp_path / "job" / "records" / "version=0").is_dir()
    retained_df = spark.read.parquet(str(tmp_path / "result"))
    assert [
        row.expires_at for row in retained_df.select("expires_at").distinct().collect()
    ] == [None]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in cli.discover_queries())


@pytest.mark.parametrize(
    "setting",
    [{"acks": "2"}, {"offset_reset": "never"}, {"run_time": datetime(2025, 3, 31)}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Settings(**setting)
