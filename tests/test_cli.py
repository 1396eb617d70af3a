"""The command line writes report tables and runs a short refresh."""

from __future__ import annotations

from hirelake.__main__ import REPORTS, main
from hirelake.session import new_work_folder


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(REPORTS)


def test_report_and_refresh(spark, small_dir):
    work = new_work_folder(spark, "test-cli")
    assert main(["report", "report_service_health", "--tables", small_dir, "--out", f"{work}/health"]) == 0
    assert spark.read.parquet(f"{work}/health").count() > 0
    args = ["refresh", "--tables", small_dir, "--lake", f"{work}/lake", "--start", "2023-11-01", "--end", "2023-11-02"]
    assert main(args) == 0
    assert spark.read.parquet(f"{work}/lake/merged/contacts-applies").count() > 0
