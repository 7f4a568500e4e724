"""Tests for the corpus operators' CLI. All conversations are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows_equal
from tests.rows import write_table
from tickpane.llm import commands
from tickpane.llm.tables import CONVERSATIONS


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        commands.parse(["--help"])
    assert "links of 85% similarity" in " ".join(capsys.readouterr().out.split())


def test_job_writes_output_and_fails_if_it_already_exists(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(commands, "build_session", lambda name: spark)
    questions = [(conv_id, 0, "user", "Is it so?") for conv_id in (1, 2)]
    answers = [(1, 1, "assistant", "Yes."), (2, 1, "assistant", "No.")]
    write_table(CONVERSATIONS, questions + answers, tmp_path / "conversations.parquet")
    output_path = str(tmp_path / "trees")
    args = ["conversation_trees", str(tmp_path), output_path]
    commands.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        commands.main(args)
    trees_df = spark.read.parquet(output_path)
    assert_rows_equal(
        trees_df.selectExpr("size(nodes)", "size(conversations)"), [(3, 2)]
    )
