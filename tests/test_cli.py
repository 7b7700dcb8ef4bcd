"""The command-line runner runs a job with typed parameters and writes its result."""

from ridegrid.__main__ import job_names, main
from ridegrid.plans import folder_jobs as jobs
from ridegrid.session import new_work_dir
from tests.support import data_dir, spark_rows


def test_runs_a_job_and_writes_parquet(spark):
    out = new_work_dir(spark, "cli")
    main(["filter_riding", data_dir("sf0.01"), "--param", "located=true", "--out", out])
    written = spark.read.parquet(out)
    assert spark_rows(written) == spark_rows(jobs.filter_riding(spark, data_dir("sf0.01"), located=True))
    assert "daily_summary" in job_names() and "seeded_store" not in job_names()
