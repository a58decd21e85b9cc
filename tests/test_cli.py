"""The command line lists every job with its purpose and runs one."""

from __future__ import annotations

from emporia.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_purpose():
    found = available_jobs()
    assert len(found) >= 50
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_running_one_job_writes_its_result(spark, sf0001, tmp_path):
    out = tmp_path / "weekday"
    assert main(["job", "revenue_per_weekday", "--raw", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 7


def test_rfm_of_no_orders_is_empty(spark):
    from emporia.operators.sales import rfm_scores
    empty = spark.createDataFrame([], "order_id bigint, customer_id bigint, ordered_at timestamp, "
                                      "amount_after_discount_usd decimal(10,2)")
    assert rfm_scores(empty).count() == 0


def test_submitted_master_and_partitions_stay():
    import os
    import subprocess
    import sys

    code = ("from emporia.__main__ import _session; s = _session(); "
            "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    given = "--master local[2] --conf spark.sql.shuffle.partitions=2000 --conf spark.ui.enabled=false pyspark-shell"
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": given},
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), capture_output=True, text=True, timeout=120)
    assert "GOT local[2] 2000" in out.stdout, out.stderr[-500:]
