"""The command line runs a job and saves or shows its result."""

import pytest

from labelscore import cli
from labelscore.plans import manual


def test_saves_a_job_result(spark, sf01, tmp_path):
    out = str(tmp_path / "matrix")
    cli.main(["manual_confusion_matrix", sf01, "--output", out, "--format", "csv"], spark)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == manual.manual_confusion_matrix(spark, sf01).count()


def test_shows_a_job_result(spark, sf01, capsys):
    cli.main(["vocabulary_table", sf01, "--show", "3"], spark)
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        cli.parse_args(["no_such_job", "x"])
