"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from linefold import cli
from tests.conftest import scale_dir


def test_lists_jobs(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_words" in out and "wordcount_whitespace_job" in out and "document_word_count" in out


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="linefold-cli-"), "top")
    assert cli.main(["top_words", "--tables", scale_dir("sf0.001"), "--out", out, "--param", "k=7"]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 8))


def test_rejects_bad_arguments():
    import pytest

    with pytest.raises(SystemExit, match="unknown job"):
        cli.main(["no_such_job", "--tables", scale_dir("sf0.001")])
    with pytest.raises(SystemExit, match="--tables is required"):
        cli.main(["top_words"])
    with pytest.raises(SystemExit, match="name=value"):
        cli.main(["top_words", "--tables", scale_dir("sf0.001"), "--param", "k"])
