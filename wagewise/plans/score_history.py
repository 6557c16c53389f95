"""Five-run score history: each account's confidence, loan limit and run date.

Two routes compute the same history:

* :func:`fold_score_history` applies runs one at a time, as production does.
  Each run is one full outer join of the previous version with the run's
  scores, written as its own immutable version, so a retried or repeated
  run changes nothing.
* :func:`score_history_versions` backfills every version in one pass: each
  score row fans out to the ``depth`` versions it appears in, and a single
  aggregation per (account, version) pivots the slots. A window over each
  account's versions tracks when the row was evicted, because a run whose
  cp and limit are both NULL keeps its date only while the row survives.

Slots are runs, not appearances: an account absent from a run gets NULL
slots for it, so gaps stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagewise.config import LIMIT_CAP, SCORE_DEPTH, RunSpec
from wagewise.functions import loan_limit, wall_clock
from wagewise.operators.history import SlotGroup, non_null_count, null_as_zero_sum, shift_and_set
from wagewise.operators.versions import complete_versions, latest_version, records, version_path, write_backfill
from wagewise.sources.sinks import is_complete, write_version

CP_SLOTS = ("cp_this", "cp_last1", "cp_last2", "cp_last3", "cp_last4")
LIMIT_SLOTS = ("limit_this", "limit_last1", "limit_last2", "limit_last3", "limit_last4")
DATE_SLOTS = ("this_run_date", "last1_run_date", "last2_run_date", "last3_run_date", "last4_run_date")

HISTORY_SCHEMA = T.StructType([
    T.StructField("account_number", T.LongType()),
    *[T.StructField(c, T.DecimalType(5, 2)) for c in CP_SLOTS],
    *[T.StructField(c, T.DecimalType(18, 2)) for c in LIMIT_SLOTS],
    *[T.StructField(c, T.TimestampNTZType()) for c in DATE_SLOTS],
    T.StructField("avg_cp", T.DoubleType()),
    T.StructField("avg_limit", T.DoubleType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


class RunKeyError(ValueError):
    """A run holds a NULL or repeated account_number."""


def check_run_keys(scores: DataFrame) -> None:
    """Reject a run whose account_number is NULL or repeated.

    One aggregation: pre-combined per account on the map side, then counted.
    """
    bad = (scores.groupBy("account_number").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("account_number").isNull()).alias("null_keys"),
                F.count_if(F.col("n") > 1).alias("repeated_keys"))
           .collect()[0])
    if bad["null_keys"] or bad["repeated_keys"]:
        raise RunKeyError(f"run holds {bad['null_keys']} NULL and {bad['repeated_keys']} repeated accounts")


def with_averages(df: DataFrame) -> DataFrame:
    """avg_cp and avg_limit: slot sums (NULL as 0) over the count of non-NULL cp slots."""
    n = non_null_count(list(CP_SLOTS))
    return (df.withColumn("avg_cp", F.when(n > 0, null_as_zero_sum(list(CP_SLOTS)) / n))
            .withColumn("avg_limit", F.when(n > 0, null_as_zero_sum(list(LIMIT_SLOTS)) / n)))


def roll_score_history(history: DataFrame, scores: DataFrame, run: RunSpec,
                       cap: int = LIMIT_CAP) -> DataFrame:
    """Apply one run's scores to the history (shift, set, insert, evict, average)."""
    current = scores.select("account_number", "average_salary", "confidence_percentage")
    groups = [
        SlotGroup(CP_SLOTS, F.col("c.confidence_percentage")),
        SlotGroup(LIMIT_SLOTS, loan_limit(F.col("c.average_salary"), cap)),
        SlotGroup(DATE_SLOTS, wall_clock(run.run_ts), counts_for_eviction=False),
    ]
    rolled = shift_and_set(history.select("account_number", *CP_SLOTS, *LIMIT_SLOTS, *DATE_SLOTS),
                           current, ["account_number"], groups)
    return with_averages(rolled).select(*HISTORY_COLUMNS)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def history_root(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/score_history"


def corrections_root(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/score_corrections"


def version_folder(spark: SparkSession, state_dir: str, run_seq: int) -> str:
    """Where the history after ``run_seq`` lies: with the latest correction that rewrote it, if there is one."""
    for correction in reversed(records(spark, corrections_root(state_dir))):
        if run_seq in correction["versions"]:
            return version_path(correction["path"], run_seq)
    return version_path(history_root(state_dir), run_seq)


def apply_score_run(spark: SparkSession, credit_score: DataFrame, run: RunSpec, state_dir: str,
                    cap: int = LIMIT_CAP) -> bool:
    """Apply one run on top of the latest earlier version; skip it if applied.

    Returns True when this call wrote the run's version.
    """
    root = history_root(state_dir)
    path = version_path(root, run.run_seq)
    if is_complete(spark, path) or run.run_seq in complete_versions(spark, root):
        return False
    prev = latest_version(spark, root, below=run.run_seq)
    base = spark.read.parquet(version_folder(spark, state_dir, prev)) if prev is not None else empty_history(spark)
    scores = credit_score.where(F.col("run_seq") == run.run_seq)
    check_run_keys(scores)
    return write_version(roll_score_history(base, scores, run, cap), path)


def read_history(spark: SparkSession, state_dir: str, run_seq: int | None = None) -> DataFrame:
    """The history version of ``run_seq`` (default: the latest complete one)."""
    root = history_root(state_dir)
    n = run_seq if run_seq is not None else latest_version(spark, root)
    if n is None:
        return empty_history(spark)
    return spark.read.parquet(version_folder(spark, state_dir, n)).select(*HISTORY_COLUMNS)


def fold_score_history(spark: SparkSession, credit_score: DataFrame, runs: list[RunSpec],
                       state_dir: str, cap: int = LIMIT_CAP) -> DataFrame:
    """Apply ``runs`` in order, each on top of the latest version below it, and return the last version.

    One call with many runs equals one call per run. A run with a NULL or
    repeated account raises; the runs before it stay applied.
    """
    for run in runs:
        apply_score_run(spark, credit_score, run, state_dir, cap)
    return read_history(spark, state_dir, runs[-1].run_seq if runs else None)


def backfill_score_history(spark: SparkSession, credit_score: DataFrame, runs: list[RunSpec],
                           state_dir: str, cap: int = LIMIT_CAP) -> DataFrame:
    """Build a history that has no versions yet in one job and return the last version.

    Gives the versions that ``fold_score_history`` gives run by run. All runs
    are checked first: if one holds a NULL or repeated account, none is applied.
    """
    check_runs_keys(credit_score.where(F.col("run_seq").isin([r.run_seq for r in runs])))
    write_backfill(score_history_versions(credit_score, runs, cap), history_root(state_dir))
    return read_history(spark, state_dir, runs[-1].run_seq)


def check_runs_keys(scores: DataFrame) -> None:
    """Reject any run holding a NULL or repeated account_number, all runs in one pass."""
    bad = (scores.groupBy("run_seq", "account_number").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("account_number").isNull()).alias("null_keys"),
                F.count_if(F.col("n") > 1).alias("repeated_keys"))
           .collect()[0])
    if bad["null_keys"] or bad["repeated_keys"]:
        raise RunKeyError(f"runs hold {bad['null_keys']} NULL and {bad['repeated_keys']} repeated accounts")


# --- one-pass backfill ------------------------------------------------------

def score_history_versions(credit_score: DataFrame, runs: list[RunSpec], cap: int = LIMIT_CAP,
                           depth: int = SCORE_DEPTH) -> DataFrame:
    """Every history version, tagged with the run_seq it follows.

    A score of run index i appears in versions i .. i+depth-1 at slot
    (version - i); the fan-out is bounded by ``depth``. The row of a version
    exists when any cp or limit slot is non-NULL. A date slot survives only
    if the row existed after every run from the slot's run to the version,
    which a running maximum of the account's last eviction tracks.
    """
    if depth != SCORE_DEPTH:
        raise ValueError("the stored history has five slots")
    idx_of = F.create_map(*[x for i, r in enumerate(runs) for x in (F.lit(r.run_seq), F.lit(i))])
    ts_of = F.array(*[wall_clock(r.run_ts) for r in runs])
    seq_of = F.array(*[F.lit(r.run_seq) for r in runs])
    last = len(runs) - 1
    scores = (credit_score.where(F.col("run_seq").isin([r.run_seq for r in runs]))
              .select("account_number",
                      idx_of[F.col("run_seq")].alias("idx"),
                      F.col("confidence_percentage").alias("cp"),
                      loan_limit("average_salary", cap).alias("lim")))
    fanned = (scores.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))))
              .withColumn("v", F.col("idx") + F.col("slot"))
              .where(F.col("v") <= last))
    aggs = []
    for s in range(depth):
        at = F.col("slot") == s
        aggs += [F.max(F.when(at, F.col("cp"))).alias(CP_SLOTS[s]),
                 F.max(F.when(at, F.col("lim"))).alias(LIMIT_SLOTS[s]),
                 F.max(at).alias(f"_scored{s}")]
    aggs.append(F.max(F.col("cp").isNotNull() | F.col("lim").isNotNull()).alias("_exists"))
    grouped = fanned.groupBy("account_number", "v").agg(*aggs)
    w = Window.partitionBy("account_number").orderBy("v")
    prev_v = F.lag("v").over(w)
    brk = F.greatest(F.when(~F.col("_exists"), F.col("v")),
                     F.when(prev_v.isNull() | (prev_v < F.col("v") - 1), F.col("v") - 1))
    grouped = (grouped.withColumn("_brk", brk)
               .withColumn("_last_brk", F.max("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    dates = [F.when(F.col(f"_scored{s}") & (F.col("v") - s > F.col("_last_brk")),
                    ts_of[F.col("v") - s]).alias(DATE_SLOTS[s]) for s in range(depth)]
    out = (grouped.where(F.col("_exists"))
           .select(seq_of[F.col("v")].alias("run_seq"), "account_number",
                   *CP_SLOTS, *LIMIT_SLOTS, *dates))
    return with_averages(out).select("run_seq", *HISTORY_COLUMNS)


def write_history_versions(versions: DataFrame, path: str) -> None:
    """Store the backfill with each version under its own run_seq folder."""
    versions.write.mode("overwrite").partitionBy("run_seq").parquet(path)


def score_history_churn(versions: DataFrame, runs: list[RunSpec]) -> DataFrame:
    """Per run: accounts the history gains, keeps with a new score, and evicts.

    Each version row is seen as 'after run k' and as 'before run k+1'; one
    aggregation per (account, run) then compares the two sides.
    """
    idx_of = F.create_map(*[x for i, r in enumerate(runs) for x in (F.lit(r.run_seq), F.lit(i))])
    seq_of = F.array(*[F.lit(r.run_seq) for r in runs])
    base = versions.select("account_number", idx_of[F.col("run_seq")].alias("i"),
                           F.col("this_run_date").isNotNull().alias("scored"))
    sides = (base.select("account_number", "i", F.lit(True).alias("after"), F.lit(False).alias("before"),
                         "scored")
             .unionByName(base.select("account_number", (F.col("i") + 1).alias("i"),
                                      F.lit(False).alias("after"), F.lit(True).alias("before"),
                                      F.lit(False).alias("scored")))
             .where(F.col("i") <= len(runs) - 1))
    per = sides.groupBy("account_number", "i").agg(F.max("after").alias("after"),
                                                    F.max("before").alias("before"),
                                                    F.max("scored").alias("scored"))
    counts = per.groupBy("i").agg(
        F.count_if(F.col("after") & ~F.col("before")).alias("inserted"),
        F.count_if(F.col("after") & F.col("before") & F.col("scored")).alias("rescored"),
        F.count_if(~F.col("after") & F.col("before")).alias("evicted"),
        F.count_if(F.col("after")).alias("size"))
    spark = versions.sparkSession
    cal = spark.createDataFrame([(i,) for i in range(len(runs))], "i int")
    return (cal.join(counts, "i", "left")
            .select(seq_of[F.col("i")].alias("run_seq"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("inserted", "rescored", "evicted", "size")]))


# --- audit of a stored history ------------------------------------------------------

def check_rebuild(credit_score: DataFrame, stored: DataFrame, runs: list[RunSpec], tolerance: float = 0.005) -> DataFrame:
    """Accounts of a stored history that disagree with a replay of all published runs.

    ``status`` is ``repeated`` (several stored rows), ``missing`` (only in the
    replay), ``extra`` (only stored) or ``different``, with the names of all
    differing columns. Averages may differ by ``tolerance``. Nothing is changed.
    """
    values = HISTORY_COLUMNS[1:]
    replay = (score_history_versions(credit_score, runs).where(F.col("run_seq") == runs[-1].run_seq)
              .select("account_number", F.struct(*values).alias("replayed")))
    kept = stored.groupBy("account_number").agg(F.count(F.lit(1)).alias("stored_rows"), F.max(F.struct(*values)).alias("kept"))

    def differs(column: str):
        a, b = F.col(f"replayed.{column}"), F.col(f"kept.{column}")
        return ~a.eqNullSafe(b) & (F.coalesce(F.abs(a - b) > tolerance, F.lit(True)) if column.startswith("avg_") else F.lit(True))

    names = F.sort_array(F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in values))))
    status = (F.when(F.col("stored_rows") > 1, "repeated").when(F.col("kept").isNull(), "missing")
              .when(F.col("replayed").isNull(), "extra").when(F.size("names") > 0, "different"))
    return (replay.join(kept, "account_number", "full").withColumn("names", names).withColumn("status", status)
            .where("status IS NOT NULL")
            .select("account_number", "status", F.when(F.col("status") == "different", F.col("names")).alias("differing_columns")))
