"""Publishing: flag gating, idempotent reruns, layer pointers, archives and backups."""

from tests.conftest import rows_of
from wagewise.config import monthly_run, monthly_runs
from wagewise.plans import publishing
from wagewise.sources.tables import Tables


def test_unset_flag_writes_nothing(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    layout = publishing.Layout(str(tmp_path))
    run = monthly_run(12)
    publishing.set_signal(spark, layout, t.check_signal, "scoring", "publish", 0)
    assert not publishing.publish_scores(spark, t, 12, run.run_ts, layout)
    assert publishing.released_runs(spark, layout) == []
    assert publishing.layer_run(spark, layout, "app") is None


def test_publish_then_rerun_changes_nothing(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    layout = publishing.Layout(str(tmp_path))
    run = monthly_run(12)
    publishing.set_signal(spark, layout, t.check_signal, "scoring", "publish", 1)
    assert publishing.publish_scores(spark, t, 12, run.run_ts, layout)
    app = rows_of(publishing.read_layer(spark, layout, "app", "credit_score", t.credit_score.schema))
    assert app == rows_of(t.credit_score.where("run_seq = 12"))
    signals = {(r.module, r.task): r.flag for r in publishing.current_signals(spark, layout, t.check_signal).collect()}
    assert signals[("scoring", "publish")] == 0
    original = {(r.module, r.task): r.flag for r in t.check_signal.collect()}
    assert all(signals[k] == v for k, v in original.items() if k != ("scoring", "publish"))
    assert not publishing.publish_scores(spark, t, 12, run.run_ts, layout)
    assert publishing.released_runs(spark, layout) == [12]


def test_a_second_release_of_a_run_does_not_release_the_next(spark, sf0001, tmp_path):
    t, layout = Tables(spark, sf0001), publishing.Layout(str(tmp_path))
    for _ in range(2):
        publishing.set_signal(spark, layout, t.check_signal, "scoring", "publish", 1)
        assert publishing.publish_scores(spark, t, 11, monthly_run(11).run_ts, layout)
        assert not publishing.read_signal(publishing.current_signals(spark, layout, t.check_signal), "scoring", "publish")
    assert not publishing.publish_scores(spark, t, 12, monthly_run(12).run_ts, layout)
    assert publishing.released_runs(spark, layout) == [11]


def test_previous_points_at_last_release_and_archive_is_immutable(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    layout = publishing.Layout(str(tmp_path))
    for run in monthly_runs(3):
        publishing.publish_run(spark, t, run.run_seq, run.run_ts, layout)
    assert publishing.layer_run(spark, layout, "previous") == 2
    assert publishing.layer_run(spark, layout, "app") == 3
    first = rows_of(publishing.archive_run(spark, t, 3, layout))
    assert first == rows_of(publishing.archive_run(spark, t, 3, layout))
    b1 = rows_of(publishing.backup_layer(spark, layout, "app", monthly_run(3).run_ts.date()))
    b2 = rows_of(publishing.backup_layer(spark, layout, "app", monthly_run(3).run_ts.date()))
    assert b1 == b2 and b1[0][1] == "credit_score_20240401"


def test_daily_publish_waits_for_flag_and_gives_up(spark, sf0001, tmp_path):
    from wagewise.plans import score_history as sh

    t = Tables(spark, sf0001)
    layout = publishing.Layout(str(tmp_path / "pub"))
    history = str(tmp_path / "hist")
    run = monthly_run(1)
    publishing.set_signal(spark, layout, t.check_signal, "scoring", "publish", 0)
    assert not publishing.wait_for_release(spark, layout, t.check_signal, "scoring", "publish", 0.2, 0.1)
    assert not publishing.daily_publish(spark, t, run, layout, history, timeout_s=0.2, poll_s=0.1)
    assert publishing.released_runs(spark, layout) == []
    publishing.set_signal(spark, layout, t.check_signal, "scoring", "publish", 1)
    assert publishing.daily_publish(spark, t, run, layout, history, timeout_s=0, poll_s=0)
    assert publishing.released_runs(spark, layout) == [1]
    assert sh.read_history(spark, history).count() > 0
    flags = {(r.module, r.task): r.flag for r in publishing.current_signals(spark, layout, t.check_signal).collect()}
    assert flags[("scoring", "publish")] == 0
    assert publishing.read_backup(spark, layout, "credit_score_20240201").count() == \
        t.credit_score.where("run_seq = 1").count()
