"""The command-line runner lists the jobs and writes a job's result."""

import os

from shopmarts.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"run_all_marts", "build_fact_order", "stream_fact_session"} <= set(listed)


def test_runs_a_job_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "freshness")
    main(["check_source_freshness", os.path.join(data_dir, "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 8 and {r.status for r in rows} <= {"pass", "warn", "error"}
