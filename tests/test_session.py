"""The shared folder comes from the session's checkpoint setting; shuffles suit the size of the tables."""

import pytest

from wagewise import jobs
from wagewise.plans import payroll
from wagewise.session import job_dir, session_for, shared_dir


def test_shared_folder_follows_the_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark) + "/x/")


def test_shuffles_of_larger_tables_have_more_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    sized = [session_for(spark, rows).conf.get("spark.sql.shuffle.partitions") for rows in (100, 4_000_000)]
    assert sized == [before, "21"] and spark.conf.get("spark.sql.shuffle.partitions") == before
    assert session_for(spark, 100).conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")


@pytest.mark.parametrize("job, plans, step", [
    (jobs.payroll_employer_match, payroll, "match_payroll_orders"), (jobs.balance_at_salary, payroll, "balance_at_salary"),
    ])
def test_salary_jobs_bound_the_share_of_a_task(spark, sf0001, monkeypatch, job, plans, step):
    shares = []

    def watched(first, *others):
        shares.append(first.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
        return first.limit(1)

    monkeypatch.setattr(plans, step, watched)
    assert job(spark, sf0001).sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") != "16m"
    assert shares == ["16m"]
