"""The command line runs a named query and the Silver build."""

import os

from conformant.__main__ import main


def test_query_to_parquet(spark, data_dir, tmp_out):
    out = os.path.join(tmp_out, "lead_time")
    assert main(["query", "report_lead_time", "--feeds", f"{data_dir}/sf0.001", "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["min_days"] <= row["max_days"]


def test_silver_build_reports_failures(data_dir, tmp_out, capsys):
    code = main(["silver-build", "--feeds", f"{data_dir}/sf0.001", "--out", os.path.join(tmp_out, "silver")])
    assert code == 1
    assert "data-quality rules failed" in capsys.readouterr().err
