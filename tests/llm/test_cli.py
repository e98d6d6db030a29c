"""Tests that the CLI describes its queries and saves complete results."""

import pytest
from pyspark.errors import AnalysisException

from deskmart.llm.cli import main, run_as_command
from deskmart.llm.queries import quality_verdicts
from tests.llm.support import append_documents, make_documents, generate_text
from tests.support import collect_by_key


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85%" in capsys.readouterr().out


def test_saves_result_and_fails_if_output_exists(spark, tmp_path):
    output_path = str(tmp_path / "result")
    args = [
        "--data-dir",
        append_documents(
            tmp_path, make_documents([generate_text(100, 1), "too short"])
        ),
        "--save-to",
        output_path,
    ]
    main(["quality_verdicts", *args])
    assert collect_by_key(spark.read.parquet(output_path), "doc_id", "kept") == {
        0: True,
        1: False,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        run_as_command(quality_verdicts, args)
