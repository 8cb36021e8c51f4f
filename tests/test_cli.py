"""The command-line entry lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from millrace.__main__ import jobs, main
from tests.conftest import tables


def test_run_writes_result(spark, scratch_dir):
    out = f"{scratch_dir}/wc"
    assert main(["run", "word_count", tables("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["word", "n"] and written.count() > 0
