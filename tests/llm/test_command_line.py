"""Test that the CLI runs a job and writes its output."""

from tests.llm.corpus import documents, store
from tests.support import collect_sorted_rows
from threadmill.llm import __main__ as command_line
from threadmill.llm.token_files import read_tokens


def test_writes_token_ids_to_given_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    sf_dir = store(tmp_path, documents=documents(spark, [(5, None)]))
    command_line.main(
        ["stored_token_ids", sf_dir, f"{sf_dir}/listing", f"{sf_dir}/tokens"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{sf_dir}/listing"), "doc_id", "n_tokens"
    ) == [(5, 1)]
    assert read_tokens(spark, f"{sf_dir}/tokens").first().ids == [0]
