"""Ready-made jobs over a folder of delivered Parquet tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the raw deliveries
(``raw_transactions``, ``raw_customers``, ``raw_accounts``, ``raw_merchants``,
``raw_channels``) and the stored ETL history (``run_log``, ``dq_results``,
``quarantine``, ``etl_state``), one ``<name>.parquet`` each, and returns a
DataFrame.  Read-only jobs return a lazy plan; jobs that run the ETL write into
a fresh store under the session's checkpoint folder and return what they read
back.

The parameters below are the ones the delivered tables are stated against.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import dimensional as dm
from ledgerline.operators import quality as q
from ledgerline.operators import reports as rp
from ledgerline.operators import staging as st
from ledgerline.plans.mart import BatchPlan, Masters
from ledgerline.plans.runs import write_dimensions
from ledgerline.session import use_utc
from ledgerline.sources.tables import read_raw, read_table

UTC = timezone.utc
# The instant "now" for the delivered tables: after every load.
AS_OF = datetime(2026, 3, 2, tzinfo=UTC)
# The stored cursor of pipeline 'transactions' used by the incremental extract.
TRANSACTIONS_CURSOR = datetime(2025, 12, 20, 13, 12, 0, 345678, tzinfo=UTC)
PIPELINE = "transactions"


def _raw_txn(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, folder, "raw_transactions")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw_txn(spark, folder)
    return q.score(st.extract_full(raw), Masters.read(spark, folder).keys(), AS_OF)


def _written_run(
    spark: SparkSession, folder: str, table: str, rows: DataFrame, run_id: str
) -> DataFrame:
    """Writes one run's rows under its id, replacing an earlier attempt, and reads them back."""
    store = _store(spark, folder, table)
    store.replace_run(table, rows)
    return store.run_rows(table, run_id).select(*rows.columns)


def _run_stamp() -> tuple[str, datetime]:
    return str(uuid.uuid4()), datetime.now(UTC).replace(microsecond=0)


# ---------------------------------------------------------------- extraction


def extract_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw transaction as one batch, repeats and NULL times kept."""
    return st.extract_full(_raw_txn(spark, folder))


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transactions strictly after the stored cursor (pushed to the scan)."""
    return st.extract_incremental(_raw_txn(spark, folder), TRANSACTIONS_CURSOR)


# ---------------------------------------------------------------- standardization


def standardize_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw currency value with its standard code and row count."""
    return st.currency_profile(_raw_txn(spark, folder))


def standardize_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw customer name with its standardized form and row count."""
    use_utc(spark)
    from ledgerline.functions.columns import standardize_name as std

    return (
        read_raw(spark, folder, "raw_customers")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("name", std(F.col("name")).alias("name_std"), "rows")
    )


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The staging batch of a full run: standardized, flagged, stamped with the run."""
    run_id, now = _run_stamp()
    raw = st.extract_full(_raw_txn(spark, folder))
    staged = st.to_staging(st.with_duplicate_suspect(st.with_currency_std(raw)), run_id, now)
    return _written_run(spark, folder, "stg_transactions", staged, run_id)


def duplicate_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of batch rows sharing account, event time and amount."""
    return st.duplicate_suspect_groups(st.extract_full(_raw_txn(spark, folder)))


# ---------------------------------------------------------------- rules


def _failing(spark: SparkSession, folder: str, rule: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = list(st.RAW_COLUMNS)
    for c in extra:
        cols.insert(cols.index("currency") + 1, c)
    raw = _raw_txn(spark, folder)
    keys = Masters.read(spark, folder).keys()
    return q.failing_rows(st.extract_full(raw), keys, AS_OF, rule).select(*cols)


def dq_required(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing any of the six required fields."""
    return _failing(spark, folder, "R001")


def dq_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose amount is not strictly between 0 and 5,000,000.00."""
    return _failing(spark, folder, "R002")


def dq_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose standardized currency is not in the allowlist."""
    return _failing(spark, folder, "R003", ("currency_std",))


def dq_not_future(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose event time lies after as_of (or is NULL)."""
    return _failing(spark, folder, "R004")


def dq_account_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose account is in no account master version."""
    return _failing(spark, folder, "R005")


def dq_channel_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose channel is in no channel master version."""
    return _failing(spark, folder, "R006")


def dq_merchant_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Card or purchase rows whose merchant is in no merchant master version."""
    return _failing(spark, folder, "R007")


def dq_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a (txn_id, source_system) key repeated within the batch."""
    return _failing(spark, folder, "R008")


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rule totals, failures and failure ratio of the full batch."""
    return q.summary(_scored(spark, folder))


def dq_first_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch row with the first rule it fails (NULL when it passes all)."""
    return _scored(spark, folder).select(*st.RAW_COLUMNS, "rule_id", "fail_reason")


def dq_daily_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failures per UTC event day, to see when bad data arrived."""
    return q.daily_failures(_scored(spark, folder))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records of a full run: failing rows with their first rule."""
    run_id, now = _run_stamp()
    rows = q.quarantine_rows(_scored(spark, folder), run_id, now)
    return _written_run(spark, folder, "quarantine_transactions", rows, run_id)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows extracted, staged, quarantined and loaded by a full run."""
    scored = _scored(spark, folder)
    return scored.agg(
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_if(~q.passed_all()).alias("rows_quarantine"),
    ).select(
        F.col("rows_raw").cast("long"),
        F.col("rows_raw").cast("long").alias("rows_stg"),
        F.col("rows_quarantine").cast("long"),
        (F.col("rows_raw") - F.col("rows_quarantine")).cast("long").alias("rows_mart"),
    )


def exclude_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose key the run did not quarantine: the rows the fact receives.

    Every copy of a repeated key fails R008 and NULL keys fail R001, so within
    one run this is exactly the rows passing all rules; no anti join is needed.
    """
    raw = _raw_txn(spark, folder)
    keys = Masters.read(spark, folder).keys()
    scored = q.score(st.extract_full(raw), keys, AS_OF, suspects=True)
    return scored.where(q.passed_all()).select(
        "txn_id",
        "txn_time",
        "amount",
        "currency_std",
        "account_id",
        "customer_id",
        "channel_id",
        "merchant_id",
        "txn_type",
        "status",
        "source_system",
        "is_duplicate_suspect",
    )


# ---------------------------------------------------------------- keys


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL account, channel and merchant master keys."""
    use_utc(spark)
    m = Masters.read(spark, folder)
    return q.distinct_keys_report(m.accounts, m.channels, m.merchants)


def fk_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch account id: whether any account master version holds it."""
    raw = _raw_txn(spark, folder)
    return q.fk_exists(raw, read_raw(spark, folder, "raw_accounts"))


def masters_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Account master versions whose key the batch mentions."""
    raw = _raw_txn(spark, folder)
    return dm.masters_in_batch(read_raw(spark, folder, "raw_accounts"), raw, "account_id")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each customer master record."""
    use_utc(spark)
    return dm.latest_per_key(read_raw(spark, folder, "raw_customers"), "customer_id")


# ---------------------------------------------------------------- mart (read-only plans)


def _full_plan(spark: SparkSession, folder: str) -> tuple[BatchPlan, dict[str, DataFrame]]:
    run_id, now = _run_stamp()
    raw = _raw_txn(spark, folder)
    plan = BatchPlan(
        st.extract_full(raw), Masters.read(spark, folder), AS_OF, run_id, now, None
    )
    return plan, plan.dims_after()


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = _store(spark, folder, name)
    batch = st.extract_full(_raw_txn(spark, folder))
    run_id, now = _run_stamp()
    return write_dimensions(store, Masters.read(spark, folder), batch, now, None, run_id, [name])[name]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension after a full run into an empty mart."""
    return _dimension(spark, folder, "dim_customer")


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    """Account dimension after a full run into an empty mart."""
    return _dimension(spark, folder, "dim_account")


def dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant dimension after a full run into an empty mart."""
    return _dimension(spark, folder, "dim_merchant")


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel dimension after a full run into an empty mart."""
    return _dimension(spark, folder, "dim_channel")


def full_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact a full run loads into an empty mart (lazy plan, nothing written)."""
    plan, dims = _full_plan(spark, folder)
    return plan.fact_rows(dims)


def resolve_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Passing rows with each natural key beside its surrogate key."""
    plan, dims = _full_plan(spark, folder)
    return dm.resolve_surrogates(plan.passing(), dims).select(
        "txn_id",
        "source_system",
        "account_id",
        "account_sk",
        "customer_id",
        "customer_sk",
        "channel_id",
        "channel_sk",
        "merchant_id",
        "merchant_sk",
    )


def unresolved_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per key kind whose natural key is NULL or unknown to the dimension."""
    resolved = resolve_surrogates(spark, folder)
    aggs = []
    for kind, (key, _dim, sk) in dm.NATURAL_KEYS.items():
        aggs.append(F.count_if(F.col(key).isNull()).alias(f"{kind}_null"))
        aggs.append(
            F.count_if(F.col(key).isNotNull() & F.col(sk).isNull()).alias(f"{kind}_unknown")
        )
    kinds = F.array(
        *[
            F.struct(
                F.lit(kind).alias("key_kind"),
                F.col(f"{kind}_null").cast("long").alias("null_key_rows"),
                F.col(f"{kind}_unknown").cast("long").alias("unknown_key_rows"),
            )
            for kind in dm.NATURAL_KEYS
        ]
    )
    return resolved.agg(*aggs).select(F.inline(kinds))


def account_owner_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose owner is missing from the customer dimension, with the reason."""
    _plan, dims = _full_plan(spark, folder)
    acc = dims["dim_account"].select("account_id", "customer_id")
    cust = dims["dim_customer"].select(F.col("customer_id").alias("__c"))
    known = read_raw(spark, folder, "raw_customers").select(
        F.col("customer_id").alias("__m")
    ).where(F.col("__m").isNotNull()).distinct()
    gaps = acc.join(cust, F.col("customer_id") == F.col("__c"), "left_anti")
    marked = gaps.join(
        known.withColumn("__known", F.lit(True)), F.col("customer_id") == F.col("__m"), "left"
    )
    return marked.select(
        "account_id",
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.lit("null owner"))
        .when(F.col("__known").isNull(), F.lit("owner in no master"))
        .otherwise(F.lit("owner not in batch"))
        .alias("reason"),
    )


def _fact_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a full run loads into an empty fact, with the columns KPIs read.

    These are exactly the fact's rows and measure columns; the surrogate-key
    joins are left out because no KPI reads a surrogate key.
    """
    return _scored(spark, folder).where(q.passed_all()).select(
        "txn_id", "source_system", "txn_time", "amount", "txn_type", "status"
    )


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline of the full-run fact: count, amount, failed rate, time range."""
    return rp.kpi_overview(_fact_measures(spark, folder))


def kpi_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Full-run fact rows per source system with their failed rate."""
    return rp.kpi_by_source(_fact_measures(spark, folder))


def kpi_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Full-run fact rows per UTC day: count, amount, failed rate."""
    return rp.kpi_daily_trend(_fact_measures(spark, folder))


def kpi_monthly_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Full-run fact rows per month, currency, channel type, customer risk level and merchant category.

    The attributes are those of the dimensions after the run: the latest master
    version of each key.  Keys and surrogates correspond one to one, so the rows
    meet the masters by natural key and no surrogates need to be numbered.
    """
    masters = Masters.read(spark, folder)
    rows = _scored(spark, folder).where(q.passed_all())
    return rp.kpi_monthly_segments(
        rows,
        channels=_latest_attribute(masters.channels, "channel_id", "channel_type"),
        customers=_latest_attribute(masters.customers, "customer_id", "risk_level"),
        merchants=_latest_attribute(masters.merchants, "merchant_id", "mcc"),
    )


def _latest_attribute(master: DataFrame, key: str, attribute: str) -> DataFrame:
    """The attribute in the latest version of each key."""
    return dm.latest_per_key(master, key).select(key, attribute)


def kpi_top_types(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve most frequent transaction types of the full-run fact."""
    return rp.kpi_top_types(_fact_measures(spark, folder))


# ---------------------------------------------------------------- history reports


def _meta(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _largest_quarantine_run(spark: SparkSession, folder: str) -> DataFrame:
    return rp.pick_run(_meta(spark, folder, "run_log"), None, "rows_quarantine")


def run_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Every quarantine row of the run with the most quarantined rows."""
    run = _largest_quarantine_run(spark, folder)
    return _meta(spark, folder, "quarantine").join(run, "run_id", "left_semi")


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """That run's quarantine rows counted by first failed rule."""
    return rp.quarantine_reasons(
        _meta(spark, folder, "quarantine"), _largest_quarantine_run(spark, folder)
    )


def quarantine_sample(spark: SparkSession, folder: str) -> DataFrame:
    """That run's 50 newest quarantine rows, deterministic order."""
    return rp.quarantine_sample(
        _meta(spark, folder, "quarantine"), _largest_quarantine_run(spark, folder), 50
    )


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rule results of the largest run that has results, worst rule first."""
    results = _meta(spark, folder, "dq_results")
    run = rp.pick_run(_meta(spark, folder, "run_log"), results, "rows_raw")
    return rp.dq_report(results, run)


def run_dq_status(spark: SparkSession, folder: str) -> DataFrame:
    """Runs without stored rule results and why."""
    return rp.run_dq_status(_meta(spark, folder, "run_log"), _meta(spark, folder, "dq_results"))


def run_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each successful run's logged counts match its stored outputs."""
    return rp.run_history_audit(
        _meta(spark, folder, "run_log"),
        _meta(spark, folder, "dq_results"),
        _meta(spark, folder, "quarantine"),
    )


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 newest runs of the audit log."""
    return rp.recent_runs(_meta(spark, folder, "run_log"), 30)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Duration and pass rate of every logged run."""
    return rp.run_metrics(_meta(spark, folder, "run_log"))


def featured_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run the monitor headlines."""
    return rp.featured_run(_meta(spark, folder, "run_log"), 30)


def selectable_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Successful runs with data offered for inspection, with labels."""
    return rp.selectable_runs(_meta(spark, folder, "run_log"), show_failed=False)


def run_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Run volume and pass-rate series for trend charts."""
    return rp.run_trend(_meta(spark, folder, "run_log"), 30)


def watermark_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every pipeline's stored cursor."""
    return rp.watermark_state(_meta(spark, folder, "etl_state"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log rows of pipeline 'transactions' started since 2026-01-01 UTC."""
    from ledgerline.sources.tables import run_log_since

    use_utc(spark)
    return run_log_since(spark, folder, PIPELINE, datetime(2026, 1, 1, tzinfo=UTC))


def batch_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored cursor: the cursor an incremental batch after it would store.

    The batch after cursor c is every row later than c, so its greatest time is
    the table's greatest time whenever that exceeds c, and c itself otherwise
    (empty batch).  One scalar subquery over the raw table serves every
    pipeline; NULL times are ignored and a NULL cursor reads everything.
    """
    state = _meta(spark, folder, "etl_state")
    top = _raw_txn(spark, folder).select(F.max("txn_time")).scalar()
    return state.select(
        "pipeline_name",
        F.col("last_watermark").alias("watermark_start"),
        F.greatest(F.col("last_watermark"), top).alias("watermark_end"),
    )


# ---------------------------------------------------------------- audited runs (write a store)


def _store(spark: SparkSession, folder: str | None, purpose: str):
    from ledgerline.session import new_work_dir
    from ledgerline.sources.store import Store

    use_utc(spark)
    return Store(spark, new_work_dir(spark, purpose), raw_source=folder)


def _seeded_store(spark: SparkSession, folder: str, purpose: str):
    from ledgerline.plans.runs import seed_state

    store = _store(spark, folder, purpose)
    seed_state(store, read_table(spark, folder, "etl_state"))
    return store


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """One audited full run into an empty mart; returns the loaded fact."""
    from ledgerline.plans.runs import run

    store = _store(spark, folder, "full-run")
    run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF)
    return store.fact()


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """One audited incremental run after the stored cursor; returns the loaded fact."""
    from ledgerline.plans.runs import run

    store = _seeded_store(spark, folder, "incremental-run")
    run(store, pipeline=PIPELINE, mode="incremental", as_of=AS_OF)
    return store.fact()


def incremental_run_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run whose new cursor ignores future times; returns the stored cursors."""
    from ledgerline.plans.runs import run

    store = _seeded_store(spark, folder, "incremental-clamped")
    run(store, pipeline=PIPELINE, mode="incremental", as_of=AS_OF, clamp_watermark=True)
    return store.etl_state().select("pipeline_name", "last_watermark")


def watermark_reset_run(spark: SparkSession, folder: str) -> DataFrame:
    """Forget the 'transactions' cursor, run incrementally (everything), store a fresh cursor."""
    from ledgerline.plans.runs import run

    store = _seeded_store(spark, folder, "reset-run")
    run(store, pipeline=PIPELINE, mode="incremental", as_of=AS_OF, reset_state=True)
    return store.etl_state().select("pipeline_name", "last_watermark")


def watermark_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Forget the 'transactions' cursor; the other pipelines keep theirs."""
    from ledgerline.plans.runs import reset_cursor

    store = _seeded_store(spark, folder, "reset")
    reset_cursor(store, PIPELINE)
    return store.etl_state()


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental runs in a row: the second finds nothing and keeps the cursor."""
    from ledgerline.plans.runs import read_cursor, run

    store = _seeded_store(spark, folder, "advance")
    rows = []
    for run_no in (1, 2):
        res = run(store, pipeline=PIPELINE, mode="incremental", as_of=AS_OF)
        rows.append(
            (run_no, res.watermark_start, res.watermark_end, res.counts["rows_raw"], read_cursor(store, PIPELINE))
        )
    return spark.createDataFrame(
        rows,
        "run_no int, watermark_start timestamp, watermark_end timestamp, rows_raw bigint, stored timestamp",
    )


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit-log row a full run leaves on a fresh log."""
    from ledgerline.plans.runs import run

    store = _store(spark, folder, "audit")
    run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF)
    return store.run_log()


def run_replay(spark: SparkSession, folder: str) -> DataFrame:
    """A full run repeated under the same run id; returns the fact after the replay."""
    from ledgerline.plans.runs import run

    store = _store(spark, folder, "replay")
    run_id = str(uuid.uuid4())
    run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF, run_id=run_id)
    run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF, run_id=run_id)
    return store.fact()


def run_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """An incremental run that fails after staging: logged as failed, nothing published.

    One row: the failed run's id, status and error, the cursor before and after,
    the published fact's row count (0: nothing published) and the rows the
    attempt left in staging.
    """
    from ledgerline.plans.runs import InjectedFailure, read_cursor, run

    store = _seeded_store(spark, folder, "failure")
    before = read_cursor(store, PIPELINE)
    run_id = str(uuid.uuid4())
    try:
        run(
            store,
            pipeline=PIPELINE,
            mode="incremental",
            as_of=AS_OF,
            run_id=run_id,
            fail_after_staging="loading stopped after staging",
        )
    except InjectedFailure:
        pass
    after = read_cursor(store, PIPELINE)
    log = store.run_log().where(F.col("run_id") == run_id)
    staged = store.run_rows("stg_transactions", run_id).count()
    fact_rows = store.fact().count()
    return log.select(
        "run_id",
        "status",
        "error_message",
        F.lit(before).cast("timestamp").alias("cursor_before"),
        F.lit(after).cast("timestamp").alias("cursor_after"),
        F.lit(fact_rows).cast("long").alias("published_fact_rows"),
        F.lit(staged).cast("long").alias("staged_rows"),
    )


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs split at 2025-09-01 by ingestion time; the later run wins per key."""
    from ledgerline.plans.runs import run

    store = _store(spark, folder, "fact-upsert")
    raw = st.extract_full(store.raw("raw_transactions"))
    cut = F.lit(datetime(2025, 9, 1, tzinfo=UTC))
    run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF, batch=raw.where(F.col("ingestion_time") < cut))
    run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF, batch=raw.where(F.col("ingestion_time") >= cut))
    return store.fact()


def quarantine_retry_run(spark: SparkSession, folder: str) -> DataFrame:
    """A full run, and two weeks later a retry of the rows it quarantined; returns those with both outcomes."""
    from ledgerline.plans.runs import retry_quarantine, run

    store = _store(spark, folder, "quarantine-retry")
    first = run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF)
    _, tested = retry_quarantine(store, first.run_id, AS_OF + timedelta(days=14), PIPELINE)
    return tested.select(
        "txn_id",
        "source_system",
        "txn_time",
        "amount",
        "currency",
        "account_id",
        "customer_id",
        "channel_id",
        "merchant_id",
        "txn_type",
        "status",
        "rule_before",
        "rule_after",
    )


# ---------------------------------------------------------------- sinks and layers


def append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the customer versions of February 2026 onward to the earlier ones."""
    store = _store(spark, None, "append")
    customers = read_raw(spark, folder, "raw_customers")
    cut = F.lit(datetime(2026, 2, 1, tzinfo=UTC))
    store.append_raw("raw_customers", customers.where(F.col("ingestion_time") < cut))
    store.append_raw("raw_customers", customers.where(F.col("ingestion_time") >= cut))
    return store.raw("raw_customers")


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Creates a store's missing tables twice (the second call changes nothing).

    One row per table: its name, layer and column count, read back from disk.
    """
    store = _store(spark, None, "layers")
    store.create_layers()
    rows = []
    for name in ("raw_transactions", "raw_customers", "raw_accounts", "raw_merchants", "raw_channels"):
        rows.append((name, "raw", len(store.raw(name).columns)))
    for name in ("stg_transactions",):
        rows.append((name, "stg", len(store.table(name).columns)))
    for name in ("dq_results", "quarantine_transactions"):
        rows.append((name, "meta", len(store.table(name).columns)))
    rows.append(("etl_run_log", "meta", len(store.run_log().columns)))
    rows.append(("etl_state", "meta", len(store.etl_state().columns)))
    for name in ("dim_customer", "dim_account", "dim_merchant", "dim_channel", "fact_transactions"):
        rows.append((name, "mart", len(store.mart(name).columns)))
    return spark.createDataFrame(rows, "table_name string, layer string, columns int")


def _load_history(store, folder: str) -> None:
    """Copies delivered rule results, quarantine rows, log and cursors into a store."""
    from ledgerline.plans.runs import seed_state
    from ledgerline.sources.store import next_seq

    spark = store.spark
    store.take_over_runs("dq_results", read_table(spark, folder, "dq_results"))
    store.take_over_runs("quarantine_transactions", read_table(spark, folder, "quarantine"))
    log = read_table(spark, folder, "run_log").withColumns(
        {"seq": F.lit(next_seq()), "mart_snapshot": F.lit(None).cast("string")}
    )
    store.append_log_rows(log)
    seed_state(store, read_table(spark, folder, "etl_state"))


def reset_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Empties the five raw tables of a store and leaves the history tables alone."""
    from ledgerline.plans.landing import land

    store = _store(spark, None, "reset-raw")
    land(store, folder)
    _load_history(store, folder)
    store.empty_raw()
    counts = [(name, store.raw(name).count()) for name in st_raw_names()]
    counts += [
        ("run_log", store.run_log().count()),
        ("dq_results", store.table("dq_results").count()),
        ("quarantine", store.table("quarantine_transactions").count()),
        ("etl_state", store.etl_state().count()),
    ]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def st_raw_names() -> list[str]:
    from ledgerline import schemas

    return list(schemas.RAW)


def purge_run(spark: SparkSession, folder: str) -> DataFrame:
    """Removes the run with the most quarantined rows from quarantine and rule results."""
    store = _store(spark, None, "purge")
    _load_history(store, folder)
    run = _largest_quarantine_run(spark, folder).collect()
    before = {
        "quarantine": store.table("quarantine_transactions").count(),
        "dq_results": store.table("dq_results").count(),
    }
    if run:
        store.purge_run("quarantine_transactions", run[0][0])
        store.purge_run("dq_results", run[0][0])
    after = {
        "quarantine": store.table("quarantine_transactions").count(),
        "dq_results": store.table("dq_results").count(),
    }
    return spark.createDataFrame(
        [(n, before[n], after[n]) for n in ("quarantine", "dq_results")],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def raw_land(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the five raw deliveries into a store; rows without lineage are refused."""
    from ledgerline.plans.landing import land, landed_loads

    store = _store(spark, None, "land")
    land(store, folder)
    return landed_loads(store)


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Channel master rows tagged as a new delivery ('REF', 2026-03-01, 'load-2')."""
    use_utc(spark)
    channels = read_raw(spark, folder, "raw_channels").select(
        "channel_id", "channel_name", "channel_type"
    )
    return st.stamp_lineage(channels, "REF", datetime(2026, 3, 1, tzinfo=UTC), "load-2")


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest merchant versions after 2026-01-01 upserted over the earlier latest versions."""
    use_utc(spark)
    merchants = read_raw(spark, folder, "raw_merchants")
    cut = F.lit(datetime(2026, 1, 1, tzinfo=UTC))
    cols = ["merchant_id", "merchant_name", "mcc", "status"]
    target = dm.latest_per_key(merchants.where(F.col("ingestion_time") < cut), "merchant_id")
    rows = dm.latest_per_key(merchants.where(F.col("ingestion_time") >= cut), "merchant_id")
    return dm.keyed_upsert(
        target.select(*cols), rows.select(*cols), "merchant_id", ["merchant_name", "mcc", "status"]
    )


def assign_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogates for customer keys seen before 2025-09-01, then for keys first seen later."""
    use_utc(spark)
    customers = read_raw(spark, folder, "raw_customers")
    cut = F.lit(datetime(2025, 9, 1, tzinfo=UTC))
    step1 = dm.assign_surrogates(
        customers.where(F.col("ingestion_time") < cut), "customer_id", "customer_sk", 0
    )
    top = step1.agg(F.max("customer_sk")).collect()[0][0] or 0
    later = customers.select("customer_id").join(step1, "customer_id", "left_anti")
    step2 = dm.assign_surrogates(later, "customer_id", "customer_sk", int(top))
    return step1.unionByName(step2)


def dq_summary_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source system (exact value, NULL one group) and rule: rows, failures, ratio.

    Shows which feeding system sends the rows each rule rejects.  The batch is
    the full batch, so R008 counts keys across all sources.
    """
    return q.summary(_scored(spark, folder), scope=["source_system"])


# ---------------------------------------------------------------- monitoring, features and copies


def account_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded transaction with its account's activity over the day and thirty days before."""
    from ledgerline.operators.activity import preceding_activity
    from ledgerline.sources.tables import write_and_read

    columns = ["txn_id", "source_system", "account_id", "merchant_id", "txn_time", "amount", "status"]
    return preceding_activity(write_and_read(_scored(spark, folder).where(q.passed_all()).select(*columns), "loaded"))


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What late and corrected deliveries change in daily figures reported before, load by load."""
    from ledgerline.plans.history import restatements
    from ledgerline.plans.sequences import LOAD

    raw = st.extract_full(_raw_txn(spark, folder))
    return restatements(q.score(raw, Masters.read(spark, folder).keys(), AS_OF, scope=LOAD).where(q.passed_all()))


def dq_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rule results, with an alert where more rows failed than preceding runs lead one to expect."""
    return rp.rule_alerts(_meta(spark, folder, "dq_results"), _meta(spark, folder, "run_log"))


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fill, distinct values, range and most frequent value of every column of the raw layer."""
    from ledgerline.operators.profile import profile_columns

    use_utc(spark)
    return profile_columns({name: read_raw(spark, folder, name) for name in st_raw_names()})


def duplicate_repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """A full run and the repair of its repeated keys; returns each such key with its outcome."""
    from ledgerline.plans.repair import repair_duplicates
    from ledgerline.plans.runs import run

    store = _store(spark, folder, "duplicate-repair")
    first = run(store, pipeline=PIPELINE, mode="full", as_of=AS_OF)
    _, keys = repair_duplicates(store, first.run_id, AS_OF, PIPELINE)
    return keys.select(
        "txn_id",
        "source_system",
        "copies",
        "sound_copies",
        "outcome",
        F.col("kept.run_id").alias("load_run_id"),
        "kept.ingestion_time",
        *[f"kept.agreed.{c}" for c in ("txn_time", "amount", "currency_std", "status")],
    )


def masked_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copies the raw layer with ids and personal details replaced; returns the copied transactions."""
    from ledgerline.plans.masking import write_masked_copy
    from ledgerline.session import new_work_dir

    use_utc(spark)
    return write_masked_copy(spark, folder, new_work_dir(spark, "masked"))["raw_transactions"]
