"""Many loads, one plan: backfills that behave like one run per load.

Deliveries arrive as loads (rows sharing ``ingestion_time`` and ``run_id``).
Relaunching the job once per load is what a scheduler does; replaying a year
of loads that way means hundreds of small sequential jobs.  The plans here give
the same results in a few distributed passes:

* :func:`process_loads` runs every load of a set of raw rows as its own audited
  run (own run id, staging/quarantine/rule-result partitions and log row).
  Rules see only their own load.  Dimensions and the fact are upserted in load
  order by a latest-load-wins merge of every run's passing rows, which is what
  applying the runs one after another produces.
* :func:`run_cursor_sequence` follows the scheduled incremental job, where run
  k reads rows visible at load k whose event time is after the cursor left by
  run k-1.  The cursor after run k is a running maximum over per-load
  aggregates; the last run that reads a row is a range lookup of its event
  time against the (small, per-load) cursor table; and the duplicate rule in
  overlapping batches becomes an interval-stabbing count per key, computed by
  a sweep over pre-aggregated positions.  No pairs of rows are ever formed.

The per-load tables have one row per delivery, so their size is bounded by the
delivery schedule, not by data volume; they are written once, so that joins
broadcast them, and numbered with small windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_day
from ledgerline.operators import dimensional as dm
from ledgerline.operators import quality as q
from ledgerline.operators.staging import extract_full, to_staging
from ledgerline.plans.mart import Masters
from ledgerline.plans.runs import ERROR_LIMIT, InjectedFailure, replace_runs, write_dimensions
from ledgerline.session import new_work_dir, use_utc
from ledgerline.sources.store import Store, by_fact_bucket, next_seq
from ledgerline.sources.tables import in_moving_order, read_raw, write_and_read

UTC = timezone.utc
AS_OF = datetime(2026, 3, 2, tzinfo=UTC)
PIPELINE = "transactions"
#: From here on the recovery job lets its next load fail.
FAILING_SINCE = datetime(2025, 9, 1, tzinfo=UTC)
LOAD = ("ingestion_time", "run_id")
RUN_OF_LOAD = ("run_id", "load_time", "load_id", "attempt")


# ---------------------------------------------------------------- loads


def load_run_id(pipeline: str, load_time: Column, load_id: Column, attempt: int = 1) -> Column:
    """A deterministic run id (uuid-shaped) for the run that processes one load.

    A new attempt at a load that failed has an id of its own.
    """
    again = [F.lit(str(attempt))] if attempt > 1 else []
    h = F.md5(F.concat_ws("|", F.lit(pipeline), load_id, F.unix_micros(load_time).cast("string"), *again))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def loads_table(raw: DataFrame) -> DataFrame:
    """One row per load: ``k`` (arrival order by ingestion_time, run_id), time, id, rows.

    The table has one row per delivery; numbering it is a small ordered pass.
    """
    loads = raw.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("rows"))
    return loads.withColumn("k", F.row_number().over(Window.orderBy(*LOAD)))


# ---------------------------------------------------------------- audit


@contextmanager
def audited(store: Store, runs: DataFrame, pipeline: str) -> Iterator[datetime]:
    """Logs every run of ``runs`` as running, and as failed if the block raises.

    ``runs`` has ``run_id`` and may name the load of each run.  Gives the start time.  The block logs the runs' success itself, with counts.
    """
    start = datetime.now(UTC)
    stamp = F.lit(start).cast("timestamp")
    base = runs.select(
        *[c for c in RUN_OF_LOAD if c in runs.columns],
        F.lit(pipeline).alias("pipeline_name"),
        stamp.alias("start_time"),
        stamp.alias("created_at"),
    )

    def log(**more) -> None:
        columns = {"seq": next_seq(), **more}
        store.append_log_rows(base.withColumns({k: F.lit(v) for k, v in columns.items()}))

    log(status="running")
    try:
        yield start
    except Exception as error:
        counts = dict.fromkeys(("rows_raw", "rows_stg", "rows_mart", "rows_quarantine"), 0)
        log(status="failed", end_time=datetime.now(UTC), error_message=str(error)[:ERROR_LIMIT], **counts)
        raise


def log_success(store: Store, runs: DataFrame, pipeline: str, start: datetime, snapshot: str) -> None:
    """Logs finished runs: ``run_id``, ``watermark_start``, ``watermark_end``, ``rows_raw``, ``rows_quarantine``."""
    store.append_log_rows(
        runs.select(
            *[c for c in RUN_OF_LOAD if c in runs.columns],
            F.lit(pipeline).alias("pipeline_name"),
            F.lit(start).cast("timestamp").alias("start_time"),
            F.lit(datetime.now(UTC)).cast("timestamp").alias("end_time"),
            F.lit("success").alias("status"),
            "watermark_start",
            "watermark_end",
            "rows_raw",
            F.col("rows_raw").alias("rows_stg"),
            (F.col("rows_raw") - F.col("rows_quarantine")).alias("rows_mart"),
            "rows_quarantine",
            F.lit(start).cast("timestamp").alias("created_at"),
            F.lit(next_seq()).alias("seq"),
            F.lit(snapshot).alias("mart_snapshot"),
        )
    )


def new_snapshot(created_at: datetime) -> str:
    return f"{created_at.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- range lookup


def count_below(rows: DataFrame, t: str, bounds: DataFrame, b: str, out: str) -> DataFrame:
    """Adds ``out``: how many ``bounds.b`` values are strictly below ``rows.t``.

    NULL bounds count as below every value.  ``bounds`` is a small table; its
    values are grouped into UTC days with a sorted array per day and a running
    count of earlier days, over a calendar spanning the bounds.  Each row then
    needs one equi-join on its day and a filter of that day's short array, so
    no row is ever paired with more than one calendar day.  Rows with NULL
    ``t`` get the NULL-bound count.
    """
    vals = bounds.where(F.col(b).isNotNull()).select(
        F.col(b).alias("__v"), utc_day(F.col(b)).alias("__d")
    )
    per_day = vals.groupBy("__d").agg(
        F.sort_array(F.collect_list("__v")).alias("__vals"), F.count(F.lit(1)).alias("__n")
    )
    span = vals.agg(F.min("__d").alias("lo"), F.max("__d").alias("hi"), F.count(F.lit(1)).alias("total"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("__d")
    )
    cal = write_and_read(
        calendar.join(per_day, "__d", "left").withColumn(
            "__before",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        ),
        "calendar",
    )
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    total = span.select("total").scalar()
    nulls = bounds.where(F.col(b).isNull()).select(F.count(F.lit(1))).scalar()
    tcol = F.col(t)
    day = utc_day(tcol)
    joined = rows.withColumn("__rd", day).join(
        cal.withColumnRenamed("__d", "__rd"), "__rd", "left"
    )
    within = F.col("__before") + F.size(F.filter(F.col("__vals"), lambda x: x < tcol))
    below = (
        F.when(tcol.isNull(), F.lit(0))
        .when(lo.isNull(), F.lit(0))
        .when(F.col("__rd") < lo, F.lit(0))
        .when(F.col("__rd") > hi, total)
        .otherwise(F.coalesce(within, F.col("__before"), F.lit(0)))
    )
    return joined.withColumn(out, (below + nulls).cast("long")).drop("__rd", "__vals", "__n", "__before")


# ---------------------------------------------------------------- load-by-load backfill


def score_loads(rows: DataFrame, masters: Masters, as_of, pipeline: str, attempt: int = 1) -> DataFrame:
    """Scores raw rows with every load as its own batch (R008 and suspects per load).

    The rows of a load are brought together, so that each run is written by few tasks.
    Where adaptive execution finds a very large load it splits it, and it merges small ones.
    """
    scored = in_moving_order(q.score(rows, masters.keys(), as_of, scope=LOAD, suspects=True)).hint("rebalance", *LOAD)
    return scored.withColumn("__run", load_run_id(pipeline, F.col("ingestion_time"), F.col("run_id"), attempt))


def latest_passing(candidates: DataFrame, order: list[Column], place: Sequence[str] = ()) -> DataFrame:
    """Per (txn_id, source_system), the passing row of the latest batch by ``order``.

    ``place`` names columns that follow from the key and by which the rows already lie.
    """
    w = Window.partitionBy(*place, *q.TXN_KEY).orderBy(*order)
    return candidates.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def process_loads(
    store: Store,
    rows: DataFrame,
    *,
    as_of,
    pipeline: str = PIPELINE,
    created_at: datetime | None = None,
    attempt: int = 1,
    fail_after_staging: str | None = None,
) -> str:
    """Runs every load in ``rows`` as its own audited run and publishes the mart.

    Re-processing a load (a retry, or more rows of it arriving later) replaces
    that run's partitions, so the outcome does not depend on how often or in
    which order loads are processed.  Every run is logged when it starts and
    when it ends, also if it fails.  ``attempt`` numbers the runs for these loads;
    ``fail_after_staging`` raises that message once the rows are staged, which
    exercises the failure path.  Returns the published snapshot id.
    """
    own_id = load_run_id(pipeline, F.col("ingestion_time"), F.col("run_id"), attempt)
    runs = write_and_read(
        rows.select(*LOAD)
        .distinct()
        .select(
            own_id.alias("run_id"),
            F.col("ingestion_time").alias("load_time"),
            F.col("run_id").alias("load_id"),
            F.lit(attempt).alias("attempt"),
        ),
        "runs",
    )
    with audited(store, runs, pipeline) as start:
        return _process_loads(
            store, rows, runs, as_of, pipeline, start, created_at or start, attempt, fail_after_staging
        )


def resume_loads(store: Store, rows: DataFrame, *, as_of, pipeline: str = PIPELINE) -> int:
    """Processes the loads in ``rows`` that no logged run has finished; returns how many attempts that took.

    A load whose run failed, or never ended, is run again under a new id, and
    loads that were never tried follow.  Finished loads are left alone.
    """
    log = store.run_log("load_time", "load_id", "attempt").where(F.col("pipeline_name") == pipeline)
    tried = log.where("load_id IS NOT NULL").groupBy("load_time", "load_id").agg(
        F.max("attempt").alias("tried"), F.bool_or(F.col("status") == "success").alias("done")
    )
    loads = rows.select(*LOAD).distinct()
    found = loads.join(
        tried, loads["ingestion_time"].eqNullSafe(tried["load_time"]) & loads["run_id"].eqNullSafe(tried["load_id"]), "left"
    )
    open_loads = write_and_read(
        found.where("NOT coalesce(done, false)").select(*LOAD, F.coalesce("tried", F.lit(0)).alias("tried")), "open-loads"
    )
    attempts = sorted((r[0] for r in open_loads.select("tried").distinct().collect()), reverse=True)
    for before in attempts:
        again = open_loads.where(F.col("tried") == before).select(*LOAD)
        process_loads(
            store, rows.join(again, list(LOAD), "left_semi"), as_of=as_of, pipeline=pipeline, attempt=before + 1
        )
    return len(attempts)


def _process_loads(
    store: Store,
    rows: DataFrame,
    run_ids: DataFrame,
    as_of,
    pipeline: str,
    start: datetime,
    created_at: datetime,
    attempt: int,
    fail_after_staging: str | None,
) -> str:
    masters = Masters(
        store.raw("raw_customers"),
        store.raw("raw_accounts"),
        store.raw("raw_merchants"),
        store.raw("raw_channels"),
    )
    scored = score_loads(rows, masters, as_of, pipeline, attempt)
    staged = to_staging(
        scored,
        F.col("__run"),
        created_at,
        keep=(
            "fail_mask",
            "rule_id",
            F.col("ingestion_time").alias("load_time"),
            F.col("run_id").alias("load_id"),
        ),
    )
    store.replace_run("stg_transactions", staged)
    if fail_after_staging:
        raise InjectedFailure(fail_after_staging)
    runs = store.table("stg_transactions").join(run_ids, "run_id", "left_semi")
    reason = F.element_at(
        F.create_map(*[x for r, n in q.RULES for x in (F.lit(r), F.lit(n))]), F.col("rule_id")
    )
    runs_scored = runs.withColumn("fail_reason", reason)
    results = q.summary(runs_scored, scope=["run_id"]).withColumn(
        "created_at", F.lit(created_at).cast("timestamp")
    )
    replace_runs(
        store,
        {
            "dq_results": results.hint("rebalance", "run_id"),
            "quarantine_transactions": q.quarantine_rows(
                runs_scored, F.col("run_id"), created_at
            ).hint("rebalance", "run_id"),
        },
    )

    published = store.published_snapshot()
    snapshot = new_snapshot(created_at)
    dims = write_dimensions(store, masters, rows, created_at, published, snapshot)

    _upsert_loads(store, runs, run_ids, dims, published, snapshot)

    log = runs.groupBy("run_id", "load_time", "load_id").agg(
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_if(F.col("fail_mask") != 0).alias("rows_quarantine"),
        F.max("txn_time").alias("watermark_end"),
    )
    log = log.withColumns({"watermark_start": F.lit(None).cast("timestamp"), "attempt": F.lit(attempt)})
    log_success(store, log, pipeline, start, snapshot)
    return snapshot


def numbered_runs(*runs: DataFrame) -> DataFrame:
    """``run_id, number``: runs in the order of their loads, those without a load first."""
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), runs)
    loads = known.groupBy("run_id").agg(F.max("load_time").alias("load_time"), F.max("load_id").alias("load_id"))
    return loads.select("run_id", F.row_number().over(Window.orderBy("load_time", "load_id", "run_id")).alias("number"))


def _upsert_loads(
    store: Store, runs: DataFrame, run_ids: DataFrame, dims: dict[str, DataFrame], published: str | None, snapshot: str
) -> None:
    """Gives every key of these runs its row of the latest load in which it passes.

    The fact's own row stands for all earlier loads, so only the buckets of the
    keys are read and written.  Staged rows of other runs are needed for a key
    alone whose row came from one of these loads and no longer passes there.
    """
    key, order = list(q.TXN_KEY), ["load_time", "load_id"]
    buckets = store.fact_buckets(runs)
    before = store.fact_in(published, buckets)
    passing = runs.where(q.passed_all())
    log = store.run_log("load_time", "load_id").where("status = 'success'").select("run_id", *order)
    numbers = write_and_read(numbered_runs(log, run_ids.select("run_id", *order), before.select("run_id")), "run-numbers")
    old = before.join(run_ids, "run_id", "left_anti")
    stale = before.join(run_ids, "run_id", "left_semi")
    kept = None
    if not stale.isEmpty():
        withdrawn = write_and_read(stale.select(*key).join(passing, key, "left_anti"), "withdrawn")
        earlier = store.table("stg_transactions").where(q.passed_all()).join(withdrawn, key, "left_semi")
        others = earlier.join(log, "run_id", "left_semi").join(run_ids, "run_id", "left_anti")
        passing = passing.unionByName(others)
        # Rows of these runs whose keys are gone from the load itself stay, as nothing replaces them.
        kept = stale.join(runs.select(*key), key, "left_anti")
    # A run's number stands for its id and load while rows move, being much shorter.
    new = dm.resolve_surrogates(passing.join(numbers, "run_id"), dims)
    columns = [c for c in dm.FACT_COLUMNS if c != "run_id"] + ["number"]
    rows = by_fact_bucket(old.join(numbers, "run_id").select(*columns).unionByName(new.select(*columns)))
    last = latest_passing(rows, [F.col("number").desc()], ["bucket"])
    last = last.join(numbers, "number").select(*dm.FACT_COLUMNS, "bucket")
    if kept is not None:
        last = last.unionByName(by_fact_bucket(kept.select(*dm.FACT_COLUMNS)))
    store.write_fact(snapshot, last, buckets, published)


# ---------------------------------------------------------------- scheduled cursor job


def cursor_history(rows: DataFrame, loads: DataFrame, clamped: bool) -> DataFrame:
    """Per load k: the cursor stored after run k and the one it started from.

    ``rows`` carries ``v`` (the first run that sees the row).  Clamped, run k
    moves the cursor to the greatest event time seen so far that is not after
    load k's time; unclamped, to the greatest event time seen so far.
    """
    timed = rows.where(F.col("txn_time").isNotNull())
    if clamped:
        times = loads.select(F.col("ingestion_time").alias("__lt"))
        timed = count_below(timed, "txn_time", times, "__lt", "__below")
        active = F.greatest(F.col("v"), F.col("__below") + F.lit(1))
    else:
        active = F.col("v")
    per_k = timed.groupBy(active.alias("k")).agg(F.max("txn_time").alias("__m"))
    hist = loads.join(per_k, "k", "left")
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cursor_after", F.max("__m").over(upto))
    return hist.withColumn("cursor_before", F.lag("cursor_after").over(Window.orderBy("k"))).drop("__m")


def _with_first_visible(raw: DataFrame, loads: DataFrame) -> DataFrame:
    first = loads.groupBy("ingestion_time").agg(F.min("k").alias("v"))
    return raw.join(first, "ingestion_time", "inner")


def _last_read(rows: DataFrame, hist: DataFrame) -> DataFrame:
    """Adds ``K``: the last run whose batch holds the row (runs are a prefix in k)."""
    befores = hist.select(F.col("cursor_before").alias("__cb"))
    with_k = count_below(rows, "txn_time", befores, "__cb", "K")
    return with_k


def rows_read(raw: DataFrame, loads: DataFrame, clamped: bool) -> tuple[DataFrame, DataFrame]:
    """The rows that the scheduled job reads, each by runs ``v`` to ``K``, and its cursor history."""
    rows = _with_first_visible(
        extract_full(raw).withColumnRenamed("run_id", "__load_id"), loads.withColumnRenamed("run_id", "__lid")
    )
    hist = write_and_read(cursor_history(rows, loads, clamped), "cursors")
    return _last_read(rows, hist).where(F.col("K") >= F.col("v")), hist


def _cursor_job(
    raw: DataFrame, loads: DataFrame, masters: Masters, clamped: bool, pipeline: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The scheduled job as sets: (rows read with v and K, passing rows, cursor history).

    A row is read by runs v..K (v: first run that sees it, K: last run whose
    cursor is below its time); it can pass only in run K.
    """
    read, hist = rows_read(raw, loads, clamped)
    at = hist.select(
        F.col("k").alias("K"),
        F.col("ingestion_time").alias("__as_of"),
        F.col("run_id").alias("__batch_load"),
    )
    cands = read.join(at, "K", "inner").where(
        F.col("txn_time").isNotNull() & (F.col("txn_time") <= F.col("__as_of"))
    )

    keyed = read.where(F.col("txn_id").isNotNull() & F.col("source_system").isNotNull())
    key = list(q.TXN_KEY)
    events = (
        keyed.select(*key, F.col("v").alias("pos"), F.lit(1).alias("d"))
        .unionByName(keyed.select(*key, (F.col("K") + 1).alias("pos"), F.lit(-1).alias("d")))
        .unionByName(cands.select(*key, F.col("K").alias("pos"), F.lit(0).alias("d")))
        .groupBy(*key, "pos")
        .agg(F.sum("d").alias("d"))
    )
    live = events.withColumn(
        "__live",
        F.sum("d").over(Window.partitionBy(*key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)),
    ).select(*key, F.col("pos").alias("K"), "__live")
    checked = cands.join(live, key + ["K"], "left").withColumn(
        "__rep", F.coalesce(F.col("__live"), F.lit(1)) > 1
    )
    batch_cols = [c for c in extract_full(raw).columns if c != "run_id"]
    scored = q.score(
        checked.select(*batch_cols, F.col("__load_id").alias("run_id"), "K", "__as_of", "__batch_load", "__rep"),
        masters.keys(),
        F.col("__as_of"),
        key_repeated="__rep",
    )
    passing = scored.where(q.passed_all()).withColumn(
        "__run", load_run_id(pipeline, F.col("__as_of"), F.col("__batch_load"))
    )
    return read, passing, hist


def run_cursor_sequence(store: Store, clamped: bool, pipeline: str = PIPELINE) -> str:
    """The scheduled incremental job after every load, from no cursor and an empty mart.

    Writes what one run per load leaves behind: a log row per run with its
    counts and cursors, a stored cursor per run that read rows, the dimensions
    and the final fact.  Returns the published snapshot id.
    """
    raw = store.raw("raw_transactions")
    masters = Masters(
        store.raw("raw_customers"), store.raw("raw_accounts"), store.raw("raw_merchants"), store.raw("raw_channels")
    )
    loads = write_and_read(loads_table(raw), "loads")
    own_id = load_run_id(pipeline, F.col("ingestion_time"), F.col("run_id")).alias("run_id")
    with audited(store, loads.select(own_id), pipeline) as start:
        read, passing, hist = _cursor_job(raw, loads, masters, clamped, pipeline)
        passing = write_and_read(passing, "passing")
        snapshot = new_snapshot(start)
        dims = write_dimensions(store, masters, read.drop("K", "v"), start, None, snapshot)
        # A run's number stands for its id while rows move, being much shorter.
        rows = by_fact_bucket(dm.fact_rows(passing, dims, F.col("K"), start).withColumnRenamed("run_id", "K"))
        last = latest_passing(rows, [F.col("K").desc()], ["bucket"])
        store.write_fact(snapshot, last.join(hist.select(F.col("k").alias("K"), own_id), "K"))

        runs = write_and_read(run_counts(read, passing, hist), "run-counts")
        cursors = runs.where("rows_read > 0 AND cursor_after IS NOT NULL").select(
            F.lit(pipeline).alias("pipeline_name"),
            F.col("cursor_after").alias("last_watermark"),
            F.lit(datetime.now(UTC)).cast("timestamp").alias("updated_at"),
            (F.lit(next_seq()) + F.col("k")).alias("seq"),
            own_id,
            F.lit(False).alias("is_reset"),
        )
        done = runs.select(
            own_id,
            F.col("cursor_before").alias("watermark_start"),
            F.col("cursor_after").alias("watermark_end"),
            F.col("rows_read").alias("rows_raw"),
            (F.col("rows_read") - F.col("rows_loaded")).alias("rows_quarantine"),
        )
        log_success(store, done, pipeline, start, snapshot)
        store.append_cursor_rows(cursors)
    return snapshot


def run_counts(read: DataFrame, passing: DataFrame, hist: DataFrame) -> DataFrame:
    """The cursor history with ``rows_read`` and ``rows_loaded`` of every run.

    Rows read by run k are those with v <= k <= K, counted by a running sum of
    +1 at v and -1 at K+1 over the (small) sequence of runs; re-read rows
    count in every run that reads them.
    """
    deltas = (
        read.select(F.col("v").cast("long").alias("k"), F.lit(1).alias("d"))
        .unionByName(read.select((F.col("K") + 1).alias("k"), F.lit(-1).alias("d")))
        .groupBy("k")
        .agg(F.sum("d").alias("d"))
    )
    loaded = passing.groupBy(F.col("K").alias("k")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hist.join(deltas, "k", "left")
        .join(loaded, "k", "left")
        .withColumn("rows_read", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(upto).cast("long"))
        .withColumn("rows_loaded", F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long"))
        .drop("d")
    )


def cursor_sequence_audit(raw: DataFrame, masters: Masters, clamped: bool, pipeline: str) -> DataFrame:
    """What each run of the scheduled job did: rows read, quarantined and loaded, and its cursors."""
    loads = write_and_read(loads_table(raw), "loads")
    return run_counts(*_cursor_job(raw, loads, masters, clamped, pipeline)).select(
        "run_id",
        "ingestion_time",
        "rows_read",
        (F.col("rows_read") - F.col("rows_loaded")).alias("rows_quarantine"),
        "rows_loaded",
        "cursor_before",
        "cursor_after",
    )


def missed_rows(raw: DataFrame, clamped: bool = True) -> DataFrame:
    """Per load: rows the scheduled job never reads (time at or before the cursor, or NULL)."""
    loads = write_and_read(loads_table(raw), "loads")
    rows = _with_first_visible(
        raw.select("txn_time", "ingestion_time", F.col("run_id").alias("__load_id")),
        loads.withColumnRenamed("run_id", "__lid"),
    )
    hist = write_and_read(cursor_history(rows, loads, clamped), "cursors")
    per = raw.join(
        hist.select("ingestion_time", "run_id", "cursor_before"), list(LOAD), "inner"
    )
    missed = F.col("cursor_before").isNotNull() & (
        F.col("txn_time").isNull() | (F.col("txn_time") <= F.col("cursor_before"))
    )
    return per.groupBy("run_id", "ingestion_time", "cursor_before").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(missed).cast("long").alias("missed_rows"),
    ).select("run_id", "ingestion_time", "rows", "missed_rows", "cursor_before")


def trace_keys(raw: DataFrame, masters: Masters, as_of) -> DataFrame:
    """What the load-by-load job made of every delivered (txn_id, source_system).

    A first count per key and load shrinks repeated and NULL keys before the
    loads of a key are brought together.
    """
    passed = q.passed_all()
    load = F.struct(*LOAD)
    per_load = (
        q.score(extract_full(raw), masters.keys(), as_of, scope=LOAD)
        .groupBy(*q.TXN_KEY, *LOAD)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~passed).alias("rejected"),
            F.min(F.when(~passed, F.col("rule_id"))).alias("rule"),
        )
    )
    traced = per_load.groupBy(*q.TXN_KEY).agg(
        F.sum("rows").alias("deliveries"),
        F.count(F.lit(1)).alias("loads"),
        F.sum("rejected").alias("rejected"),
        F.max_by("rule", F.when(F.col("rejected") > 0, load)).alias("last_rule"),
        F.max(F.when(F.col("rejected") < F.col("rows"), load)).alias("fact_load"),
        F.max(load).alias("last_load"),
    )
    outcome = (
        F.when(F.col("fact_load").isNull(), "rejected")
        .when(F.col("fact_load") == F.col("last_load"), "loaded")
        .otherwise("outdated")
    )
    return traced.select(
        *q.TXN_KEY,
        "deliveries",
        "loads",
        "rejected",
        "last_rule",
        F.col("fact_load.run_id").alias("fact_load_run_id"),
        F.col("fact_load.ingestion_time").alias("fact_ingestion_time"),
        outcome.alias("outcome"),
    )


def masters_in_time(passing: DataFrame, masters: Masters) -> DataFrame:
    """The passing rows whose masters had been delivered when their run took place (``__as_of``)."""
    for master, key, needed in (
        (masters.accounts, "account_id", F.lit(True)),
        (masters.channels, "channel_id", F.lit(True)),
        (masters.merchants, "merchant_id", q.needs_merchant()),
    ):
        since = master.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("ingestion_time").alias("__since"))
        in_time = F.coalesce(F.col("__since") <= F.col("__as_of"), F.lit(False))
        passing = passing.join(since, key, "left").where(~needed | in_time).drop("__since")
    return passing


def compare_facts(raw: DataFrame, masters: Masters, as_of) -> DataFrame:
    """Transactions in which the scheduled clamped job's fact differs from the load-by-load backfill's.

    A scheduled run knows only the masters delivered by then, the backfill knows all.
    """
    loads = write_and_read(loads_table(raw), "loads")
    _, passing, _ = _cursor_job(raw, loads, masters, True, PIPELINE)
    scheduled = latest_passing(masters_in_time(passing, masters), [F.col("K").desc()])
    complete = q.score(extract_full(raw), masters.keys(), as_of, scope=LOAD).where(q.passed_all())
    backfill = latest_passing(complete, [F.col("ingestion_time").desc(), F.col("run_id").desc()])

    values = F.struct("txn_time", "amount", "currency_std", "txn_type", "status")
    both = scheduled.select(*q.TXN_KEY, values.alias("s")).join(
        backfill.select(*q.TXN_KEY, values.alias("b")), list(q.TXN_KEY), "full"
    )
    difference = F.when(F.col("s").isNull(), "missing").when(F.col("b").isNull(), "extra").otherwise("changed")
    return both.where(~F.col("s").eqNullSafe(F.col("b"))).select(
        *q.TXN_KEY,
        difference.alias("difference"),
        F.col("s.txn_time").alias("scheduled_time"),
        F.col("b.txn_time").alias("backfill_time"),
        F.col("s.amount").alias("scheduled_amount"),
        F.col("b.amount").alias("backfill_amount"),
        F.col("s.status").alias("scheduled_status"),
        F.col("b.status").alias("backfill_status"),
    )


# ---------------------------------------------------------------- jobs over delivered tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, Masters]:
    use_utc(spark)
    return read_raw(spark, folder, "raw_transactions"), Masters.read(spark, folder)


def load_sequence_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered load processed as its own audited run; returns the final fact."""
    store = Store(spark, new_work_dir(spark, "load-sequence"), raw_source=folder)
    process_loads(store, extract_full(store.raw("raw_transactions")), as_of=AS_OF)
    return store.fact()


def load_sequence_recovery(spark: SparkSession, folder: str, failing_since: datetime = FAILING_SINCE) -> DataFrame:
    """The backfill fails at the first load since a given time and is started again; returns every attempt."""
    store = Store(spark, new_work_dir(spark, "load-recovery"), raw_source=folder)
    recover_loads(store, failing_since)
    return store.run_log("load_time", "load_id", "attempt").select(
        "run_id",
        F.col("load_id").alias("load_run_id"),
        F.col("load_time").alias("ingestion_time"),
        "attempt",
        "status",
        "watermark_end",
        "rows_raw",
        "rows_stg",
        "rows_quarantine",
        "rows_mart",
        "error_message",
    )


def recover_loads(store: Store, failing_since: datetime) -> None:
    """Runs the backfill up to a load that fails after staging, then starts it again."""
    raw = extract_full(store.raw("raw_transactions"))
    late = raw.where(F.col("ingestion_time") >= F.lit(failing_since)).select(F.min(F.struct(*LOAD)).alias("load")).select("load.*")
    failing = write_and_read(late.where("run_id IS NOT NULL"), "failing-load")
    if not failing.isEmpty():
        first = failing.select(F.struct(*LOAD)).scalar()
        before = raw.where(F.struct(*LOAD) < first)
        if not before.isEmpty():
            process_loads(store, before, as_of=AS_OF)
        try:
            process_loads(store, raw.join(failing, list(LOAD), "left_semi"), as_of=AS_OF, fail_after_staging="the job was stopped")
        except InjectedFailure:
            pass
    resume_loads(store, raw, as_of=AS_OF)


def run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per load of the load-by-load backfill: rows delivered, quarantined and loaded.

    Counted from what the backfill wrote: raw rows per load, the quarantine
    partition of its run, and its staged rows that reached the fact.
    """
    store = Store(spark, new_work_dir(spark, "reconcile"), raw_source=folder)
    raw = extract_full(store.raw("raw_transactions"))
    process_loads(store, raw, as_of=AS_OF)
    delivered = raw.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("rows_raw")).withColumn(
        "__run", load_run_id(PIPELINE, F.col("ingestion_time"), F.col("run_id"))
    )
    quarantined = store.table("quarantine_transactions").groupBy(F.col("run_id").alias("__run")).agg(
        F.count(F.lit(1)).alias("rows_quarantine")
    )
    loaded = (
        store.table("stg_transactions")
        .where(F.col("fail_mask") == 0)
        .groupBy(F.col("run_id").alias("__run"))
        .agg(F.count(F.lit(1)).alias("rows_mart"))
    )
    return (
        delivered.join(quarantined, "__run", "left")
        .join(loaded, "__run", "left")
        .select(
            "run_id",
            "ingestion_time",
            F.col("rows_raw").cast("long"),
            F.coalesce(F.col("rows_quarantine"), F.lit(0)).cast("long").alias("rows_quarantine"),
            F.coalesce(F.col("rows_mart"), F.lit(0)).cast("long").alias("rows_mart"),
        )
    )


def cursor_sequence_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled clamped incremental job after every load; returns the final fact."""
    use_utc(spark)
    store = Store(spark, new_work_dir(spark, "cursor-sequence"), raw_source=folder)
    run_cursor_sequence(store, clamped=True)
    return store.fact()


def default_cursor_sequence_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled job with the unclamped cursor after every load; returns the final fact."""
    use_utc(spark)
    store = Store(spark, new_work_dir(spark, "default-cursor-sequence"), raw_source=folder)
    run_cursor_sequence(store, clamped=False)
    return store.fact()


def cursor_sequence_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, what the scheduled clamped job did: rows read, quarantined, loaded, cursors."""
    raw, masters = _inputs(spark, folder)
    return cursor_sequence_audit(raw, masters, True, PIPELINE)


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows the scheduled clamped job never reads."""
    raw, _masters = _inputs(spark, folder)
    return missed_rows(raw, clamped=True)


def transaction_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered transaction key: its deliveries, its rejections, and the load the fact took it from."""
    raw, masters = _inputs(spark, folder)
    return trace_keys(raw, masters, AS_OF)


def mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and corrections that the scheduled job lost, against the load-by-load backfill."""
    raw, masters = _inputs(spark, folder)
    return compare_facts(raw, masters, AS_OF)
