import pytest

from eventrisk.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"fire_probability_end_to_end", "weather_key_violations", "latest_model"} <= set(jobs)
    assert "station_region_labels" in jobs and "score" not in jobs


def test_main_runs_a_job_and_refuses_to_overwrite(spark, sf01, scratch):
    out = f"{scratch}/latest"
    assert main(["latest_model", sf01, out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["latest_model", sf01, out], spark=spark)
