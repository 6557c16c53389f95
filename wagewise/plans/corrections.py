"""Corrections of runs that are already published."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.config import LIMIT_CAP, RunSpec
from wagewise.operators.versions import add_record, complete_versions, records, version_path
from wagewise.plans import score_history as sh
from wagewise.sources.sinks import write_version


def current_scores(spark: SparkSession, credit_score: DataFrame, run_seq: int, state_dir: str) -> DataFrame:
    """Scores that count for ``run_seq``: its latest correction, or else those in ``credit_score``."""
    for correction in reversed(records(spark, sh.corrections_root(state_dir))):
        if correction["replaced"] == run_seq:
            return spark.read.parquet(f"{correction['path']}/credit_score")
    return credit_score.where(F.col("run_seq") == run_seq)


def correct_run(spark: SparkSession, credit_score: DataFrame, corrected: DataFrame, runs: list[RunSpec], run_seq: int,
                state_dir: str, cap: int = LIMIT_CAP) -> None:
    """Replace all scores of published run ``run_seq`` by ``corrected`` and fold it and the later ``runs`` again.

    ``runs`` must name every folded run from ``run_seq`` on. The new scores and
    history versions lie in a folder of their own, and readers turn to it when
    the record of the replacement is written, the last step: they see the old
    history or the new one, and a correction that stops half-way can be
    started again. Withdrawn scores, earlier versions and published layers stay.
    """
    folded = [n for n in complete_versions(spark, sh.history_root(state_dir)) if n >= run_seq]
    again = sorted((r for r in runs if r.run_seq in folded), key=lambda r: r.run_seq)
    if run_seq not in folded or len(again) != len(folded):
        raise ValueError(f"runs {folded} are folded from run {run_seq} on; name them all")
    path = f"{sh.corrections_root(state_dir)}/{uuid.uuid4().hex}"
    write_version(corrected.select("account_number", "average_salary", "confidence_percentage"), f"{path}/credit_score")
    earlier = [n for n in complete_versions(spark, sh.history_root(state_dir)) if n < run_seq]
    history = sh.read_history(spark, state_dir, earlier[-1]) if earlier else sh.empty_history(spark)
    for run in again:
        scores = (spark.read.parquet(f"{path}/credit_score") if run.run_seq == run_seq
                  else current_scores(spark, credit_score, run.run_seq, state_dir))
        sh.check_run_keys(scores)
        write_version(sh.roll_score_history(history, scores, run, cap), version_path(path, run.run_seq))
        history = spark.read.parquet(version_path(path, run.run_seq))
    add_record(spark, sh.corrections_root(state_dir), {"replaced": run_seq, "path": path, "versions": folded})
