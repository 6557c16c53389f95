"""Rebuilt runs and corrections of published ones replace what they should and nothing else."""

from decimal import Decimal

import pytest

from tests.conftest import rows_of
from wagewise.config import monthly_runs
from wagewise.plans import corrections
from wagewise.plans import score_history as sh
from wagewise.session import job_dir

SCORES = "run_seq int, account_number long, average_salary decimal(18,2), confidence_percentage decimal(5,2)"


def score(run, account, salary, cp=50):
    return run, account, Decimal(salary), Decimal(cp)


@pytest.fixture()
def published(spark):
    """Four small runs, made up for the test: account 2 is scored in run 2 alone."""
    rows = [score(r, 1, 1000 * r) for r in range(1, 5)] + [score(2, 2, 700)]
    scores, runs, state = spark.createDataFrame(rows, SCORES), monthly_runs(4), job_dir(spark, "corrections")
    sh.fold_score_history(spark, scores, runs, state)
    return scores, runs, state


def fold_anew(spark, scores, runs):
    return rows_of(sh.fold_score_history(spark, scores, runs, job_dir(spark, "anew")))


def test_correction_equals_folding_the_corrected_runs(spark, published):
    scores, runs, state = published
    first = rows_of(sh.read_history(spark, state, 1))
    corrected = spark.createDataFrame([score(2, 1, 5000), score(2, 3, 900)], SCORES)
    expected = fold_anew(spark, scores.where("run_seq <> 2").union(corrected), runs)
    for _ in range(2):  # once more changes nothing
        corrections.correct_run(spark, scores, corrected, runs, 2, state)
        assert rows_of(sh.read_history(spark, state)) == expected
    assert rows_of(sh.read_history(spark, state, 1)) == first

    # A second correction and a new run build on the first one.
    third = spark.createDataFrame([score(3, 4, 100)], SCORES)
    corrections.correct_run(spark, scores, third, runs, 3, state)
    more = scores.union(spark.createDataFrame([score(5, 1, 10)], SCORES))
    sh.apply_score_run(spark, more, monthly_runs(5)[-1], state)
    assert rows_of(sh.read_history(spark, state)) == fold_anew(
        spark, more.where("run_seq NOT IN (2, 3)").union(corrected).union(third), monthly_runs(5))


def test_stopped_correction_leaves_the_history(spark, published, monkeypatch):
    scores, runs, state = published
    before = rows_of(sh.read_history(spark, state))
    corrected = spark.createDataFrame([score(2, 1, 5000)], SCORES)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(corrections, "add_record", stop)
        with pytest.raises(RuntimeError):
            corrections.correct_run(spark, scores, corrected, runs, 2, state)
    assert rows_of(sh.read_history(spark, state)) == before


def test_correction_needs_every_later_run(spark, published):
    scores, runs, state = published
    with pytest.raises(ValueError):
        corrections.correct_run(spark, scores, scores.where("run_seq = 2"), runs[:3], 2, state)
