"""Tests for splitting validated rows into valid and quarantine outputs in a single write."""

import pytest

from tests.support import make_df, collect_sorted_rows
from threadmill.sources.output import Output, read_pipe_separated

VALIDATED_SCHEMA = "id long, reason string"
GOOD = [(1, None), (1, None)]
BAD = [(2, "early"), (3, "unknown"), (4, "unknown")]


@pytest.mark.parametrize("as_files", [False, True])
def test_each_run_overwrites_both_outputs_even_when_empty(spark, tmp_path, as_files):
    for valid_rows, invalid_rows in [(GOOD, BAD), (GOOD, []), ([], BAD), ([], [])]:
        output = Output(spark, tmp_path)
        valid_df = output.judged(
            "likes",
            make_df(spark, VALIDATED_SCHEMA, valid_rows + invalid_rows),
            ("unknown",),
            as_files,
        )
        folder = output.folder / "quarantine/likes"
        quarantine_df = (
            read_pipe_separated(folder, VALIDATED_SCHEMA)
            if as_files
            else spark.read.parquet(folder.path)
        )
        assert (collect_sorted_rows(valid_df), collect_sorted_rows(quarantine_df)) == (
            [row[:1] for row in valid_rows],
            invalid_rows,
        )
        assert output.counts == {
            "read/likes": len(valid_rows + invalid_rows),
            "likes": len(valid_rows),
            "quarantine/likes": len(invalid_rows),
            "quarantine/likes/unknown": sum(
                reason == "unknown" for _, reason in invalid_rows
            ),
        }
        assert not (output.folder / "_staging").names("")
