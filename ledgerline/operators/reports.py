"""Business, quality and run-monitoring reports.  Each is a DataFrame function.

Rates are computed in exact integer arithmetic and rounded half up.  Sorts
carry unique tie-breakers so every report is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    is_failed,
    pct_half_up,
    seconds_between,
    utc_day,
)

# ---------------------------------------------------------------- fact KPIs


def kpi_overview(fact: DataFrame) -> DataFrame:
    """One row: count, summed amount, failed-status rate and event-time range."""
    return fact.agg(
        F.count(F.lit(1)).alias("txn_cnt"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(is_failed(F.col("status"))).alias("__failed"),
        F.min("txn_time").alias("min_txn_time"),
        F.max("txn_time").alias("max_txn_time"),
    ).select(
        F.col("txn_cnt").cast("long").alias("txn_cnt"),
        "total_amount",
        pct_half_up(F.col("__failed"), F.col("txn_cnt")).alias("fail_rate_pct"),
        "min_txn_time",
        "max_txn_time",
    )


def _grouped_rate(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(is_failed(F.col("status"))).alias("__failed"),
    ).select(
        key,
        F.col("cnt").cast("long").alias("cnt"),
        pct_half_up(F.col("__failed"), F.col("cnt")).alias("fail_rate_pct"),
    )


def kpi_by_source(fact: DataFrame) -> DataFrame:
    """Rows and failed-status rate per exact source_system, largest first."""
    return _grouped_rate(fact, "source_system").orderBy(
        F.col("cnt").desc(), F.col("source_system").asc_nulls_last()
    )


def kpi_monthly_segments(
    rows: DataFrame, channels: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Count, amount, failed-status rate and customers per month and segment.

    ``channels``, ``customers`` and ``merchants`` hold one row per key with the
    attribute that segments the rows; a row without a match counts under NULL.
    Only customers with a match are counted.
    """
    known = customers.select("customer_id", "risk_level", F.col("customer_id").alias("__customer"))
    return (
        rows.select(
            "txn_time", "currency_std", "amount", "status", "channel_id", "customer_id", "merchant_id"
        )
        .join(channels, "channel_id", "left")
        .join(known, "customer_id", "left")
        .join(merchants, "merchant_id", "left")
        .groupBy(
            F.trunc(utc_day(F.col("txn_time")), "month").alias("month"),
            "currency_std",
            "channel_type",
            "risk_level",
            "mcc",
        )
        .agg(
            F.count(F.lit(1)).alias("txn_cnt"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
            F.count_if(is_failed(F.col("status"))).alias("__failed"),
            F.count_distinct("__customer").alias("customers"),
        )
        .select(
            "month",
            "currency_std",
            "channel_type",
            "risk_level",
            "mcc",
            "txn_cnt",
            "total_amount",
            pct_half_up(F.col("__failed"), F.col("txn_cnt")).alias("fail_rate_pct"),
            "customers",
        )
    )


def kpi_daily_trend(fact: DataFrame) -> DataFrame:
    """Count, total amount and failed-status rate per UTC event day, ascending."""
    return (
        fact.where(F.col("txn_time").isNotNull())
        .groupBy(utc_day(F.col("txn_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txn_cnt"),
            F.sum("amount").alias("total_amount"),
            F.count_if(is_failed(F.col("status"))).alias("__failed"),
        )
        .select(
            "day",
            F.col("txn_cnt").cast("long").alias("txn_cnt"),
            F.col("total_amount").cast("decimal(28,2)").alias("total_amount"),
            pct_half_up(F.col("__failed"), F.col("txn_cnt")).alias("fail_rate_pct"),
        )
        .orderBy("day")
    )


def kpi_top_types(fact: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most frequent transaction types (NULL is a group), ties by type."""
    return (
        _grouped_rate(fact, "txn_type")
        .orderBy(F.col("cnt").desc(), F.col("txn_type").asc_nulls_last())
        .limit(n)
    )


# ---------------------------------------------------------------- quality reports


def pick_run(run_log: DataFrame, eligible: DataFrame | None, by: str) -> DataFrame:
    """The one run with the greatest non-NULL ``by`` (ties: later start, greater id).

    ``eligible`` optionally restricts candidates to run ids present in it.
    Returns a one-column frame ``run_id`` with at most one row.
    """
    cands = run_log.where(F.col(by).isNotNull())
    if eligible is not None:
        cands = cands.join(eligible.select("run_id").distinct(), "run_id", "left_semi")
    return (
        cands.orderBy(F.col(by).desc(), F.col("start_time").desc(), F.col("run_id").desc())
        .limit(1)
        .select("run_id")
    )


def dq_report(dq_results: DataFrame, run: DataFrame) -> DataFrame:
    """A run's stored rule results with fail_pct from the stored 3-place ratio."""
    return (
        dq_results.join(run, "run_id", "left_semi")
        .select(
            "rule_id",
            "rule_name",
            F.col("total_cnt").cast("long"),
            F.col("fail_cnt").cast("long"),
            (F.col("fail_ratio") * F.lit(100)).cast("decimal(7,2)").alias("fail_pct"),
        )
        .orderBy(F.col("fail_cnt").desc(), F.col("rule_id").asc())
    )


def quarantine_reasons(quarantine: DataFrame, run: DataFrame) -> DataFrame:
    """Quarantine rows of one run counted by first failed rule, largest first."""
    return (
        quarantine.join(run, "run_id", "left_semi")
        .groupBy("rule_id", "fail_reason")
        .agg(F.count(F.lit(1)).cast("long").alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("rule_id").asc(), F.col("fail_reason").asc())
    )


SAMPLE_ORDER = [
    "rule_id",
    "fail_reason",
    "txn_id",
    "txn_time",
    "amount",
    "currency",
    "account_id",
    "customer_id",
    "channel_id",
    "merchant_id",
    "txn_type",
    "status",
    "source_system",
]


def quarantine_sample(quarantine: DataFrame, run: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` quarantine rows of a run (10 to 500), deterministic top-N."""
    if not 10 <= n <= 500:
        raise ValueError("quarantine sample size must be between 10 and 500")
    return (
        quarantine.join(run, "run_id", "left_semi")
        .orderBy(
            F.col("created_at").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in SAMPLE_ORDER],
        )
        .limit(n)
        .select(*SAMPLE_ORDER)
    )


def run_dq_status(run_log: DataFrame, dq_results: DataFrame) -> DataFrame:
    """Runs without stored rule results, explained as no new data or results missing."""
    return run_log.join(
        dq_results.select("run_id").distinct(), "run_id", "left_anti"
    ).select(
        "run_id",
        "status",
        F.col("rows_raw").cast("long"),
        F.when(F.coalesce(F.col("rows_raw"), F.lit(0)) == 0, F.lit("no new data"))
        .otherwise(F.lit("results missing"))
        .alias("dq_status"),
    )


def run_history_audit(run_log: DataFrame, dq_results: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Does each successful run's logged counts agree with its stored quarantine and results?"""
    q = quarantine.groupBy("run_id").agg(F.count(F.lit(1)).alias("quarantine_rows"))
    r = dq_results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rule_rows"), F.max("total_cnt").alias("dq_total_cnt")
    )
    runs = run_log.where(F.col("status") == F.lit("success"))
    j = runs.join(q, "run_id", "left").join(r, "run_id", "left")
    qrows = F.coalesce(F.col("quarantine_rows"), F.lit(0)).cast("long")
    consistent = F.coalesce(
        (F.col("rows_quarantine") == qrows)
        & (F.col("rows_raw") == F.col("rows_stg"))
        & (F.col("rows_raw") == F.col("rows_mart") + F.col("rows_quarantine"))
        & (F.col("dq_total_cnt").isNull() | (F.col("dq_total_cnt") == F.col("rows_raw"))),
        F.lit(False),
    )
    return j.select(
        "run_id",
        F.col("rows_raw").cast("long"),
        F.col("rows_quarantine").cast("long"),
        qrows.alias("quarantine_rows"),
        F.coalesce(F.col("rule_rows"), F.lit(0)).cast("long").alias("rule_rows"),
        F.col("dq_total_cnt").cast("long"),
        consistent.alias("consistent"),
    )


# ---------------------------------------------------------------- run monitor

RUN_LOG_VIEW = [
    "run_id",
    "pipeline_name",
    "start_time",
    "end_time",
    "status",
    "rows_raw",
    "rows_stg",
    "rows_quarantine",
    "rows_mart",
    "watermark_start",
    "watermark_end",
    "error_message",
]


def recent_runs(run_log: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` runs (5 to 200) by start time, ties by run id, all but created_at."""
    if not 5 <= n <= 200:
        raise ValueError("recent run count must be between 5 and 200")
    return (
        run_log.orderBy(F.col("start_time").desc(), F.col("run_id").asc())
        .limit(n)
        .select(*RUN_LOG_VIEW)
    )


def with_run_metrics(runs: DataFrame) -> DataFrame:
    """Adds duration_seconds and pass_rate_pct; NULL counts read as 0."""
    raw = F.coalesce(F.col("rows_raw"), F.lit(0)).cast("long")
    mart = F.coalesce(F.col("rows_mart"), F.lit(0)).cast("long")
    return runs.withColumns(
        {
            "rows_raw": raw,
            "rows_mart": mart,
            "duration_seconds": seconds_between(F.col("start_time"), F.col("end_time")),
            "pass_rate_pct": F.when(raw == 0, F.lit(None).cast("double")).otherwise(
                F.lit(100.0) * mart.cast("double") / raw.cast("double")
            ),
        }
    )


def run_metrics(run_log: DataFrame) -> DataFrame:
    return with_run_metrics(run_log).select(
        "run_id", "status", "rows_raw", "rows_mart", "duration_seconds", "pass_rate_pct"
    )


def featured_run(run_log: DataFrame, n: int = 30) -> DataFrame:
    """Among the recent runs, the largest successful run with data, else the newest."""
    cands = with_run_metrics(recent_runs(run_log, n))
    eligible = (F.col("status") == F.lit("success")) & (F.col("rows_raw") > 0)
    return (
        cands.orderBy(
            F.when(eligible, F.lit(0)).otherwise(F.lit(1)),
            F.when(eligible, F.col("rows_raw")).desc_nulls_last(),
            F.col("start_time").desc(),
            F.col("run_id").asc(),
        )
        .limit(1)
        .select(
            "run_id",
            "status",
            "start_time",
            "rows_raw",
            "rows_mart",
            F.coalesce(F.col("pass_rate_pct"), F.lit(0.0)).alias("pass_rate_pct"),
            "duration_seconds",
        )
    )


def selectable_runs(run_log: DataFrame, show_failed: bool = False) -> DataFrame:
    """Runs offered for inspection, with a display label."""
    newest = run_log.orderBy(F.col("start_time").desc(), F.col("run_id").asc()).limit(200)
    raw = F.coalesce(F.col("rows_raw"), F.lit(0)).cast("long")
    label = F.concat_ws(
        "",
        F.date_format(F.col("start_time"), "yyyy-MM-dd HH:mm:ssZ"),
        F.lit(" | "),
        F.col("status"),
        F.lit(" | rows_raw="),
        raw.cast("string"),
        F.lit(" | "),
        F.col("run_id"),
    )
    out = newest.select("run_id", "start_time", "status", F.col("rows_raw").cast("long"), label.alias("label"))
    if show_failed:
        return out.orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    return out.where(
        (F.col("status") == F.lit("success")) & (F.coalesce(F.col("rows_raw"), F.lit(0)) > 0)
    ).orderBy(F.col("rows_raw").desc(), F.col("start_time").desc(), F.col("run_id").asc())


def run_trend(run_log: DataFrame, n: int = 30) -> DataFrame:
    """Volume and pass-rate series over the recent runs ('all') and the newest ten ('last10')."""
    cands = with_run_metrics(recent_runs(run_log, n))
    ranked = cands.withColumn(
        "__rank", F.row_number().over(Window.orderBy(F.col("start_time").desc(), F.col("run_id").asc()))
    )
    cols = [
        "run_id",
        "start_time",
        "rows_raw",
        F.coalesce(F.col("rows_quarantine"), F.lit(0)).cast("long").alias("rows_quarantine"),
        "rows_mart",
        F.coalesce(F.col("pass_rate_pct"), F.lit(0.0)).alias("pass_rate_pct"),
    ]
    all_series = ranked.select(F.lit("all").alias("series"), *cols)
    last10 = ranked.where(F.col("__rank") <= 10).select(F.lit("last10").alias("series"), *cols)
    return all_series.unionByName(last10).orderBy(
        F.col("series"), F.col("start_time").asc(), F.col("run_id").desc()
    )


def watermark_state(etl_state: DataFrame) -> DataFrame:
    """Every pipeline's stored cursor with its update time, by name."""
    return etl_state.select("pipeline_name", "last_watermark", "updated_at").orderBy("pipeline_name")


def rule_alerts(results: DataFrame, log: DataFrame, history: int = 30) -> DataFrame:
    """Stored rule results with what the pipeline's preceding runs lead one to expect.

    The expected failures are the share that failed in up to ``history`` preceding
    runs times the rows tested now.  A result is an alert above that by more than
    three standard deviations of a binomial count.  A rule without history gives none.
    """
    runs = log.select("run_id", "pipeline_name", "start_time")
    before = Window.partitionBy("pipeline_name", "rule_id").orderBy("start_time", "run_id").rowsBetween(-history, -1)
    share = F.try_divide(F.sum("fail_cnt").over(before).cast("double"), F.sum("total_cnt").over(before).cast("double"))
    expected = F.col("share") * F.col("total_cnt")
    deviation = F.sqrt(F.greatest(F.col("expected_cnt") * (1 - F.col("share")), F.lit(0.0)))
    return (
        results.select("run_id", "rule_id", "total_cnt", "fail_cnt")
        .join(runs, "run_id")
        .withColumn("share", share)
        .withColumn("expected_cnt", expected)
        .withColumn("limit_cnt", F.when(F.col("share").isNotNull(), F.col("expected_cnt") + 3 * deviation))
        .select(
            "run_id",
            "rule_id",
            "pipeline_name",
            "start_time",
            "total_cnt",
            "fail_cnt",
            "expected_cnt",
            "limit_cnt",
            F.coalesce(F.col("fail_cnt") > F.col("limit_cnt"), F.lit(False)).alias("alert"),
        )
    )
