"""Audited ETL runs over a :class:`~ledgerline.sources.store.Store`.

One run, full or incremental:

1. read the pipeline's stored cursor (incremental only; optionally forget it first),
2. log the run as ``running`` and purge any earlier attempt of the same run id,
3. extract the batch (rows after the cursor; the logged range on a replay),
4. standardize, score and write the staging partition, then rule results and
   quarantine rows, all from the one written staging partition,
5. refresh the four dimensions and upsert the fact into a new mart snapshot,
6. log ``success`` naming that snapshot, then store the new cursor
   (incremental runs with data only).

An error after the start is logged as ``failed`` with the first 4,000
characters of its message and re-raised; the cursor and the published mart are
left as they were, because only a success row publishes a snapshot.

The driver program handles only counts, the cursor and a few surrogate-key
maxima; every row stays in Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.operators import dimensional as dm
from ledgerline.operators import quality as q
from ledgerline.operators.staging import extract_full, to_staging
from ledgerline.plans.mart import Masters
from ledgerline.sources.store import Store, by_fact_bucket, next_seq
from ledgerline.sources.tables import write_and_read

UTC = timezone.utc
ERROR_LIMIT = 4000


def now_utc() -> datetime:
    return datetime.now(UTC)


def utc_instant(micros: int | None) -> datetime | None:
    """The instant so many microseconds after 1970, in UTC.

    Timestamps reach the driver program as microseconds: collected as datetimes
    they would pass through its local zone, where an hour repeats each autumn.
    """
    return None if micros is None else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def collect_utc(rows: DataFrame) -> list[dict]:
    """Collects a few rows as dicts whose timestamps are UTC datetimes."""
    times = {name for name, kind in rows.dtypes if kind == "timestamp"}
    plain = rows.select(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in rows.columns])
    return [{k: utc_instant(v) if k in times else v for k, v in r.asDict().items()} for r in plain.collect()]


# ---------------------------------------------------------------- cursor


def read_cursor(store: Store, pipeline: str) -> datetime | None:
    """The pipeline's stored cursor, or None when it has none (or it was reset)."""
    rows = collect_utc(store.etl_state().where(F.col("pipeline_name") == F.lit(pipeline)).select("last_watermark"))
    return rows[0]["last_watermark"] if rows else None


def store_cursor(store: Store, pipeline: str, watermark, run_id: str | None = None) -> None:
    store.append_event(
        "etl_state",
        [
            {
                "pipeline_name": pipeline,
                "last_watermark": watermark,
                "updated_at": now_utc(),
                "seq": next_seq(),
                "run_id": run_id,
                "is_reset": False,
            }
        ],
    )


def reset_cursor(store: Store, pipeline: str) -> None:
    """Forgets one pipeline's cursor (a tombstone row); data is untouched."""
    store.append_event(
        "etl_state",
        [
            {
                "pipeline_name": pipeline,
                "last_watermark": None,
                "updated_at": now_utc(),
                "seq": next_seq(),
                "run_id": None,
                "is_reset": True,
            }
        ],
    )


def seed_state(store: Store, state: DataFrame) -> None:
    """Loads stored cursors (pipeline_name, last_watermark, updated_at) into the store."""
    rows = collect_utc(state.select("pipeline_name", "last_watermark", "updated_at"))
    for r in rows:
        r.update({"seq": next_seq(), "run_id": None, "is_reset": False})
    if rows:
        store.append_event("etl_state", rows)


# ---------------------------------------------------------------- audit log


def _log(store: Store, row: dict) -> None:
    row = dict(row)
    row.setdefault("created_at", row.get("start_time"))
    row["seq"] = next_seq()
    store.append_event("run_log", [row])


def logged_run(store: Store, run_id: str) -> dict | None:
    """The run's log row, with ``read_until``: the greatest event time it read, if logged."""
    rows = collect_utc(store.run_log().where(F.col("run_id") == F.lit(run_id)))
    if not rows:
        return None
    events = store.run_log_events().where(F.col("run_id") == F.lit(run_id))
    return rows[0] | collect_utc(events.agg(F.max_by("read_until", "seq").alias("read_until")))[0]


@dataclass
class RunResult:
    run_id: str
    pipeline: str
    mode: str
    status: str
    watermark_start: datetime | None = None
    watermark_end: datetime | None = None
    counts: dict = field(default_factory=dict)
    snapshot: str | None = None


class InjectedFailure(RuntimeError):
    """Raised on request after staging, to exercise the failure path."""


def _max_surrogate(dim: DataFrame, sk: str) -> int:
    row = dim.agg(F.max(sk)).collect()[0][0]
    return int(row or 0)


def replace_runs(store: Store, tables: dict[str, DataFrame]) -> None:
    """Writes run partitions of several tables; the independent jobs run side by side."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: store.replace_run(*item), tables.items()))


def write_dimensions(
    store: Store,
    masters: Masters,
    batch: DataFrame,
    updated_at: datetime,
    published: str | None,
    snapshot: str,
    names: Sequence[str] = tuple(dm.DIMENSIONS),
) -> dict[str, DataFrame]:
    """Refreshes the named dimensions into ``snapshot`` and returns them as written.

    The refreshes are independent, so their jobs are submitted together
    and run side by side on the cluster.
    """

    def one(name: str) -> DataFrame:
        spec = dm.DIMENSIONS[name]
        before = None if published is None else store.mart(name, published)
        top = 0 if before is None else _max_surrogate(before, spec.sk)
        refreshed = dm.refresh_dimension(spec, before, masters.for_dimension(name), batch, updated_at, top)
        store.write_mart(name, snapshot, refreshed)
        return store.mart(name, snapshot)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(one, names)))


def run(
    store: Store,
    *,
    pipeline: str = "transactions",
    mode: str = "incremental",
    run_id: str | None = None,
    as_of: datetime | None = None,
    reset_state: bool = False,
    clamp_watermark: bool = False,
    batch: DataFrame | None = None,
    fail_after_staging: str | None = None,
) -> RunResult:
    """Runs the job once and returns its logged outcome.

    ``batch`` overrides extraction with given raw rows (a load-by-load runner
    passes one load); ``fail_after_staging`` raises that message after the
    staging write, which exercises the failure path.
    """
    if mode not in ("full", "incremental"):
        raise ValueError("mode must be 'full' or 'incremental'")
    spark = store.spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    run_id = run_id or str(uuid.uuid4())
    as_of = as_of or now_utc()
    start = now_utc()

    previous = logged_run(store, run_id)
    if reset_state:
        reset_cursor(store, pipeline)
    cursor = read_cursor(store, pipeline) if mode == "incremental" else None

    # A replayed incremental run re-reads the range it logged the first time.
    replay_range = None
    if previous is not None and mode == "incremental" and previous.get("watermark_end") is not None:
        # A clamped run read further than the cursor it stored.
        replay_range = (previous["watermark_start"], previous["read_until"] or previous["watermark_end"])
        watermark_start = replay_range[0]
    else:
        watermark_start = cursor

    base = {
        "run_id": run_id,
        "pipeline_name": pipeline,
        "start_time": start,
        "status": "running",
        "watermark_start": watermark_start,
        "created_at": start,
    }
    _log(store, base)
    try:
        if previous is not None:
            for table in ("stg_transactions", "dq_results", "quarantine_transactions"):
                store.purge_run(table, run_id)

        raw = store.raw("raw_transactions")
        if batch is not None:
            extracted = batch
        elif replay_range is not None:
            lo, hi = replay_range
            cond = F.col("txn_time") <= F.lit(hi)
            if lo is not None:
                cond = cond & (F.col("txn_time") > F.lit(lo))
            else:
                cond = cond | F.col("txn_time").isNull()
            extracted = extract_full(raw).where(cond)
        elif cursor is not None:
            extracted = extract_full(raw).where(F.col("txn_time") > F.lit(cursor))
        else:
            extracted = extract_full(raw)

        masters = Masters(
            store.raw("raw_customers"),
            store.raw("raw_accounts"),
            store.raw("raw_merchants"),
            store.raw("raw_channels"),
        )
        stats = _stage(store, extracted, masters, run_id, as_of, start)
        rows_raw = stats["rows_raw"]
        batch_max = stats["max_clamped"] if clamp_watermark else stats["max_time"]
        watermark_end = batch_max if batch_max is not None else watermark_start
        counts = {
            "rows_raw": rows_raw,
            "rows_stg": rows_raw,
            "rows_quarantine": stats["rows_quarantine"],
            "rows_mart": rows_raw - stats["rows_quarantine"],
        }
        if fail_after_staging:
            raise InjectedFailure(fail_after_staging)

        published = store.published_snapshot()
        if rows_raw == 0:
            snapshot = published
        else:
            snapshot = _publish(store, extracted, masters, run_id, start, published, previous is not None)

        done = {
            **base,
            "status": "success",
            "end_time": now_utc(),
            "watermark_end": watermark_end,
            **counts,
        }
        done["mart_snapshot"] = snapshot
        done["read_until"] = stats["max_time"]
        _log(store, done)
        moves_forward = cursor is None or (batch_max is not None and batch_max > cursor)
        if mode == "incremental" and rows_raw > 0 and batch_max is not None and moves_forward:
            store_cursor(store, pipeline, batch_max, run_id)
        return RunResult(run_id, pipeline, mode, "success", watermark_start, watermark_end, counts, snapshot)
    except Exception as exc:
        _log(
            store,
            {
                **base,
                "status": "failed",
                "end_time": now_utc(),
                "rows_raw": 0,
                "rows_stg": 0,
                "rows_quarantine": 0,
                "rows_mart": 0,
                "error_message": str(exc)[:ERROR_LIMIT],
            },
        )
        raise


def _stage(
    store: Store, extracted: DataFrame, masters: Masters, run_id: str, as_of: datetime, created_at: datetime
) -> dict:
    """Scores the batch and writes its staging partition; returns batch statistics.

    The statistics (rows, greatest event time, greatest one not after as_of,
    failing rows) are observed while the partition is written, so they cost
    no extra pass over the batch.
    """
    scored = q.score(extracted, masters.keys(), as_of, suspects=True)
    staged = to_staging(scored, run_id, created_at, keep=("fail_mask", "rule_id"))
    obs = Observation(f"stage_{run_id}")
    observed = staged.observe(
        obs,
        F.count(F.lit(1)).alias("rows_raw"),
        F.max(F.unix_micros("txn_time")).alias("max_time"),
        F.max(F.when(F.col("txn_time") <= F.lit(as_of), F.unix_micros("txn_time"))).alias("max_clamped"),
        F.count_if(F.col("fail_mask") != 0).alias("rows_quarantine"),
    )
    store.replace_run("stg_transactions", observed)
    got = obs.get
    return {
        "rows_raw": int(got.get("rows_raw") or 0),
        "max_time": utc_instant(got.get("max_time")),
        "max_clamped": utc_instant(got.get("max_clamped")),
        "rows_quarantine": int(got.get("rows_quarantine") or 0),
    }


def _publish(
    store: Store,
    extracted: DataFrame,
    masters: Masters,
    run_id: str,
    created_at: datetime,
    published: str | None,
    replayed: bool,
) -> str:
    """Writes rule results and quarantine from the staged partition, then a mart snapshot."""
    stg = store.run_rows("stg_transactions", run_id)
    reason = F.element_at(
        F.create_map(*[x for r, n in q.RULES for x in (F.lit(r), F.lit(n))]), F.col("rule_id")
    )
    stg_scored = stg.withColumn("fail_reason", reason)
    results = q.summary(stg_scored).select(
        F.lit(run_id).alias("run_id"),
        "rule_id",
        "rule_name",
        "total_cnt",
        "fail_cnt",
        "fail_ratio",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
    replace_runs(
        store,
        {
            "dq_results": results,
            "quarantine_transactions": q.quarantine_rows(stg_scored, run_id, created_at),
        },
    )

    snapshot = f"{created_at.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    dims = write_dimensions(store, masters, extracted, created_at, published, snapshot)

    passing = stg_scored.where(q.passed_all())
    new_rows = dm.fact_rows(passing, dims, run_id, created_at)
    if replayed or published is None:
        # Rows of the earlier attempt may lie in any bucket.
        buckets = None
        fact_before = store.mart("fact_transactions", published).where(~F.col("run_id").eqNullSafe(F.lit(run_id)))
    else:
        buckets = store.buckets_to_rewrite(published, passing)
        fact_before = store.fact_in(published, buckets)
    # A first run, or a replay of the only one, finds no rows that stay.
    fact = new_rows if fact_before.isEmpty() else dm.fact_upsert(fact_before, new_rows, by_fact_bucket, ["bucket"])
    store.write_fact(snapshot, fact, buckets, published)
    return snapshot


def retry_quarantine(store: Store, run_id: str, as_of: datetime, pipeline: str = "transactions") -> tuple[RunResult, DataFrame]:
    """Tests the rows that run ``run_id`` quarantined once more, as a run of its own.

    Rows that pass by now go into the fact.  The others are quarantined under the
    new run with their present reason, and the old run's entries are removed
    last, so that a retry that fails loses nothing.  Returns the new run and its
    rows, each with the first rule it failed before and now (``rule_before``,
    ``rule_after``).
    """
    masters = Masters(*[store.raw(f"raw_{name}") for name in ("customers", "accounts", "merchants", "channels")])
    held = store.run_rows("quarantine_transactions", run_id).withColumnRenamed("rule_id", "rule_before").drop("fail_reason")
    scored = q.score(held, masters.keys(), as_of).withColumnRenamed("rule_id", "rule_after")
    tested = write_and_read(scored.drop("fail_mask", "fail_reason", "currency_std"), "retried")
    done = run(store, pipeline=pipeline, mode="full", as_of=as_of, batch=extract_full(tested))
    store.purge_run("quarantine_transactions", run_id)
    return done, tested
