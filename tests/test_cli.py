"""The command line runs a report and a transform run."""

from hoopline.__main__ import main
from hoopline.sources.landing import list_landing_files


def test_report_and_transform(spark, data_root, workdir):
    data = f"{data_root}/sf0.001"
    assert main(["report", "scoring_leaders", "--data", data, "--out", workdir]) == 0
    assert spark.read.parquet(f"{workdir}/scoring_leaders").count() > 0
    assert main(["report", "no_such_job", "--data", data, "--out", workdir]) == 2
    out = f"{workdir}/run"
    assert main(["extract", "--data", data, "--out", out, "--seasons", "2024", "2025"]) == 0
    years = {r.blob_name[-8:-4] for r in list_landing_files(spark, f"{out}/landing").collect()}
    assert years and years <= {"2024", "2025"}
    assert main(["load", "--data", data, "--out", out]) == 0
    # The staged uniqueness test fails on these tables (namesakes), so the run reports an error.
    assert main(["transform", "--data", data, "--out", f"{workdir}/run", "--at", "2026-10-01 00:00:00"]) == 1
    assert spark.read.parquet(f"{workdir}/run/audit").count() == 8
