"""What happened over time: dimensions with history, and the scheduled job run by run.

The scheduled job reads a row in consecutive runs, from the first that sees it
to the last whose cursor lies before it.  The plans here work on such spans of
runs: a span is aggregated before it is laid out over its runs, and a master
version takes effect in the first run of a span that it meets.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_failed, standardize_name, utc_day
from ledgerline.operators import dimensional as dm
from ledgerline.operators import quality as q
from ledgerline.operators.staging import extract_full, with_currency_std
from ledgerline.operators.versions import with_valid_versions, with_validity
from ledgerline.plans.mart import Masters
from ledgerline.plans.runs import run
from ledgerline.plans.sequences import AS_OF, LOAD, PIPELINE, count_below, loads_table, rows_read
from ledgerline.session import new_work_dir, use_utc
from ledgerline.sources.store import Store
from ledgerline.sources.tables import in_moving_order, read_raw, write_and_read

#: Per master: its key, and the attributes a fact row shows with their source.
SHOWN: dict[str, tuple[str, dict[str, Callable[[], Column]]]] = {
    "raw_customers": (
        "customer_id",
        {"customer_name": lambda: standardize_name(F.col("name")), "risk_level": lambda: F.col("risk_level")},
    ),
    "raw_accounts": (
        "account_id",
        {
            "owner_id": lambda: F.col("customer_id"),
            "account_type": lambda: F.col("account_type"),
            "account_status": lambda: F.col("status"),
        },
    ),
    "raw_merchants": (
        "merchant_id",
        {
            "merchant_name": lambda: F.col("merchant_name"),
            "mcc": lambda: F.col("mcc"),
            "merchant_status": lambda: F.col("status"),
        },
    ),
    "raw_channels": (
        "channel_id",
        {"channel_name": lambda: F.col("channel_name"), "channel_type": lambda: F.col("channel_type")},
    ),
}


# ---------------------------------------------------------------- versioned mart


def write_versioned_mart(store: Store, run_id: str, snapshot: str) -> DataFrame:
    """Writes four dimensions that keep every version, and the run's fact with the attributes then valid."""
    passing = store.run_rows("stg_transactions", run_id).where(q.passed_all())
    fact = in_moving_order(passing.select("txn_id", "source_system", "txn_time", "amount", *[key for key, _ in SHOWN.values()]))
    tables = {}
    for master, (key, attributes) in SHOWN.items():
        versions = with_validity(store.raw(master), key).select(
            key, *[value().alias(name) for name, value in attributes.items()], "valid_from", "valid_to"
        )
        written = store.write_history(master.replace("raw_", "versioned_"), snapshot, versions)
        tables[key] = (written, list(attributes))
    # An account is used by few customers, so the two are looked up together.
    for keys in (["customer_id", "account_id"], ["merchant_id"], ["channel_id"]):
        fact = with_valid_versions(fact, {key: tables[key] for key in keys}, F.col("txn_time"))
    shown = [name for _, attributes in SHOWN.values() for name in attributes]
    return store.write_history("versioned_fact", snapshot, fact.select("txn_id", "source_system", "txn_time", "amount", *shown))


# ---------------------------------------------------------------- changes of the dimensions


def mention_spans(read: DataFrame, key: str) -> DataFrame:
    """``key, first, last``: the runs whose batch mentions the key, as spans that do not overlap."""
    spans = read.where(F.col(key).isNotNull()).groupBy(key, F.col("v").alias("first")).agg(F.max("K").alias("last"))
    earlier = Window.partitionBy(key).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    after = F.coalesce(F.max("last").over(earlier) + 1, F.lit(1))
    return spans.withColumn("first", F.greatest("first", after)).where("first <= last")


def applied_versions(spans: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """``versions`` (with ``known``: the first run that knows it) that some run applies, with that run ``k``.

    A version waits for the first run that mentions its key, and is never
    applied if a newer one is known by then.
    """
    events = spans.withColumn("known", F.col("first")).unionByName(versions, allowMissingColumns=True)
    order = Window.partitionBy(key).orderBy("known", F.col("first").asc_nulls_last())
    until_now = order.rowsBetween(Window.unboundedPreceding, 0)
    from_now = order.rowsBetween(0, Window.unboundedFollowing)
    mentioned = F.max("last").over(until_now) >= F.col("known")
    run = F.when(mentioned, F.col("known")).otherwise(F.min("first").over(from_now))
    placed = events.withColumn("k", run).where(F.col("first").isNull() & F.col("k").isNotNull())
    newer = F.lead("known").over(Window.partitionBy(key).orderBy("known"))
    return placed.withColumn("__newer", newer).where("__newer IS NULL OR __newer > k").select("k", *versions.columns)


def dimension_changes(
    read: DataFrame, loads: DataFrame, master: DataFrame, spec: dm.DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Attribute changes of one dimension per run ``k``, and how many keys each run refreshed."""
    key, kind = spec.key, spec.name.removeprefix("dim_")
    times = loads.select(F.col("ingestion_time").alias("__lt"))
    seen = count_below(with_validity(master, key), "ingestion_time", times, "__lt", "__earlier")
    versions = seen.select(
        key,
        (F.col("__earlier") + 1).alias("known"),
        "ingestion_time",
        F.struct(*[value().alias(name) for name, value in spec.attributes.items()]).alias("now"),
    )
    # Of versions that the same run gets to know, the newest counts.
    versions = versions.groupBy(key, "known").agg(F.max_by("now", "ingestion_time").alias("now"))
    spans = mention_spans(read, key)

    before = F.lag("now").over(Window.partitionBy(key).orderBy("k"))
    applied = applied_versions(spans, versions, key).withColumn("was", before)
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("attribute"), F.col(f"was.{name}").alias("old_value"), F.col(f"now.{name}").alias("new_value"))
            for name in spec.attributes
        ]
    )
    changes = (
        applied.select("k", key, F.when(F.col("was").isNull(), "insert").otherwise("update").alias("change"), F.inline(pairs))
        .where("change = 'insert' OR NOT old_value <=> new_value")
        .select("k", F.lit(kind).alias("dimension"), F.col(key).alias("natural_key"), "attribute", "change", "old_value", "new_value")
    )

    known = versions.groupBy(key).agg(F.min("known").alias("__known"))
    touched = spans.join(known, key).withColumn("first", F.greatest("first", "__known")).where("first <= last")
    steps = touched.select(F.col("first").alias("k"), F.lit(1).alias("d")).unionByName(
        touched.select((F.col("last") + 1).alias("k"), F.lit(-1).alias("d"))
    )
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    counts = loads.join(steps.groupBy("k").agg(F.sum("d").alias("d")), "k", "left").select(
        "run_id", "ingestion_time", F.lit(kind).alias("dimension"), F.coalesce(F.sum("d").over(upto), F.lit(0)).alias("keys_touched")
    )
    return changes, counts


def write_dimension_history(store: Store) -> tuple[DataFrame, DataFrame]:
    """Stores what each run of the scheduled job changes in the dimensions, and how many keys it touches."""
    raw = store.raw("raw_transactions")
    loads = write_and_read(loads_table(raw), "loads")
    read, _ = rows_read(raw, loads, clamped=True)
    keys = [spec.key for spec in dm.DIMENSIONS.values()]
    read = write_and_read(read.groupBy(*keys, "v").agg(F.max("K").alias("K")), "mentions")
    changes, counts = [], []
    for name, spec in dm.DIMENSIONS.items():
        changed, touched = dimension_changes(read, loads, store.raw(dm.DIMENSION_MASTERS[name]), spec)
        changes.append(changed)
        counts.append(touched)
    for parts in (changes, counts):
        while len(parts) > 1:
            parts.append(parts.pop(0).unionByName(parts.pop(0)))
    named = changes[0].join(loads.select("k", "run_id", "ingestion_time"), "k").select(
        "run_id", "ingestion_time", *[c for c in changes[0].columns if c != "k"]
    )
    return store.write_history("dimension_changes", "all", named), store.write_history("dimension_touches", "all", counts[0])


# ---------------------------------------------------------------- failures run by run


def mentioned_keys(read: DataFrame, key: str) -> DataFrame:
    """``__key, v, K, n``: how many rows with a key, NULL included, the same runs read.

    Most rows may have no key or the same one, so they are counted before a master is joined.
    """
    return read.groupBy(F.col(key).alias("__key"), "v", "K").agg(F.count(F.lit(1)).alias("n"))


def failing_spans(read: DataFrame, loads: DataFrame, masters: Masters) -> DataFrame:
    """For R001 to R007 the runs in which rows fail: ``rule_id, first, last, n, new, oldest``.

    A row fails from its first run on: to its last if nothing mends it, else to
    the last run before its time has come or its master is known.
    """
    times = loads.select(F.col("ingestion_time").alias("__lt"))
    rows = count_below(with_currency_std(read), "txn_time", times, "__lt", "__future")
    always, first = F.col("K"), F.col("v").cast("long").alias("first")
    last = {
        "R001": F.when(~q.required_ok(), always),
        "R002": F.when(~q.amount_ok(), always),
        "R003": F.when(~q.currency_ok(), always),
        "R004": F.when(F.col("txn_time").isNull(), always).otherwise(F.least(always, "__future")),
    }
    failing = F.array(*[F.struct(F.lit(rule).alias("rule_id"), run.cast("long").alias("last")) for rule, run in last.items()])
    spans = rows.select(first, F.lit(1).cast("long").alias("n"), F.inline(failing))
    for rule, tested, master, key in (
        ("R005", read, masters.accounts, "account_id"),
        ("R006", read, masters.channels, "channel_id"),
        ("R007", read.where(q.needs_merchant()), masters.merchants, "merchant_id"),
    ):
        since = master.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.min("ingestion_time").alias("__since"))
        known = count_below(since, "__since", times, "__lt", "__known").drop("__since")
        unknown = F.least(always, "__known").cast("long").alias("last")
        spans = spans.unionByName(
            mentioned_keys(tested, key).join(known, "__key", "left").select(first, "n", F.lit(rule).alias("rule_id"), unknown)
        )
    return (
        spans.where("last >= first")
        .groupBy("rule_id", "first", "last")
        .agg(F.sum("n").alias("n"))
        .select("rule_id", "first", "last", "n", F.col("n").alias("new"), F.col("first").alias("oldest"))
    )


def repeated_spans(read: DataFrame) -> DataFrame:
    """The same for R008: runs whose batch holds a key twice or more, from a sweep over each key's rows."""
    key = list(q.TXN_KEY)
    spans = read.groupBy(*key, "v", "K").agg(F.count(F.lit(1)).alias("n"))
    begins = spans.select(*key, F.col("v").cast("long").alias("first"), F.col("n").alias("d"), F.col("n").alias("new"), F.lit(None).alias("since"))
    ends = spans.select(*key, (F.col("K") + 1).alias("first"), (-F.col("n")).alias("d"), F.lit(0).alias("new"), F.col("v").alias("since"))
    order = Window.partitionBy(*key).orderBy("first")
    return (
        begins.unionByName(ends)
        .groupBy(*key, "first")
        .agg(F.sum("d").alias("d"), F.sum("new").alias("new"), F.min("since").alias("since"))
        .withColumn("n", F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("last", F.lead("first").over(order) - 1)
        # The oldest of the rows that leave later; those that come later are younger.
        .withColumn("oldest", F.min("since").over(order.rowsBetween(1, Window.unboundedFollowing)))
        .where("n > 1")
        .groupBy("first", "last", "oldest")
        .agg(F.sum("n").alias("n"), F.sum("new").alias("new"))
        .select(F.lit("R008").alias("rule_id"), "first", "last", "n", "new", F.col("oldest").cast("long").alias("oldest"))
    )


def failures_by_run(raw: DataFrame, masters: Masters) -> DataFrame:
    """Per run of the scheduled job and rule: rows read, rows failing, and how long they have been failing.

    The spans laid out here are aggregated: their number depends on the number
    of runs, not of rows.
    """
    loads = write_and_read(loads_table(raw), "loads")
    read, _ = rows_read(raw, loads, clamped=True)
    read = write_and_read(read, "read")
    spans = failing_spans(read, loads, masters).unionByName(repeated_spans(read))
    known_before = F.when(F.col("k") > F.col("first"), F.col("n")).otherwise(F.col("n") - F.col("new"))
    failures = (
        spans.withColumn("k", F.explode(F.sequence("first", "last")))
        .groupBy("k", "rule_id")
        .agg(
            F.sum("n").alias("fail_cnt"),
            F.sum(known_before).alias("reread_fail_cnt"),
            F.max(F.col("k") - F.col("oldest") + 1).alias("max_runs"),
        )
    )
    totals = (
        read.groupBy("v", "K")
        .count()
        .select(F.explode(F.sequence(F.col("v").cast("long"), F.col("K"))).alias("k"), "count")
        .groupBy("k")
        .agg(F.sum("count").alias("total_cnt"))
    )
    rules = F.explode(F.array(*[F.lit(rule) for rule in q.RULE_IDS])).alias("rule_id")
    return (
        totals.select("k", "total_cnt", rules)
        .join(failures, ["k", "rule_id"], "left")
        .join(loads, "k")
        .select(
            "run_id",
            "ingestion_time",
            "rule_id",
            "total_cnt",
            F.coalesce("fail_cnt", F.lit(0)).alias("fail_cnt"),
            F.coalesce("reread_fail_cnt", F.lit(0)).alias("reread_fail_cnt"),
            "max_runs",
        )
    )


# ---------------------------------------------------------------- restated figures


def restatements(passing: DataFrame) -> DataFrame:
    """What each load changes in the daily figures of the fact, by the day of the transactions.

    ``passing`` holds the rows that passed the rules in their load.  A row takes the
    place of the same transaction's row from the load before, so it adds its own
    values to its day and takes the old ones from theirs.  No fact is built.
    """
    figures = ["txn_cnt", "total_amount", "failed_cnt"]
    row = F.struct(
        utc_day(F.col("txn_time")).alias("day"),
        F.lit(1).cast("long").alias("txn_cnt"),
        F.col("amount").alias("total_amount"),
        is_failed(F.col("status")).cast("long").alias("failed_cnt"),
    )
    before = F.lag("new").over(Window.partitionBy(*q.TXN_KEY).orderBy(*LOAD))
    versions = passing.select(*q.TXN_KEY, *LOAD, row.alias("new")).withColumn("old", before)
    taken = F.struct(F.col("old.day").alias("day"), *[(-F.col(f"old.{c}")).alias(c) for c in figures])
    changes = (
        versions.select(*LOAD, F.inline(F.array("new", taken)))
        .where("day IS NOT NULL")
        .groupBy(*LOAD, "day")
        .agg(*[F.sum(c).alias(f"{c}_change") for c in figures])
        .where(" OR ".join(f"{c}_change <> 0" for c in figures))
    )
    so_far = Window.partitionBy("day").orderBy(*LOAD).rowsBetween(Window.unboundedPreceding, 0)
    kinds = {"txn_cnt": "long", "total_amount": "decimal(28,2)", "failed_cnt": "long"}
    return changes.select(
        "run_id",
        "ingestion_time",
        "day",
        *[F.sum(f"{c}_change").over(so_far).cast(kind).alias(c) for c, kind in kinds.items()],
        *[F.col(f"{c}_change").cast(kind).alias(f"{c}_change") for c, kind in kinds.items()],
    )


# ---------------------------------------------------------------- jobs over delivered tables


def versioned_mart_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """A full run whose fact shows the master attributes that were valid at each transaction's time."""
    store = Store(spark, new_work_dir(spark, "versioned-mart"), raw_source=folder)
    done = run(store, pipeline=PIPELINE, mode="full", as_of=as_of)
    return write_versioned_mart(store, done.run_id, done.snapshot or "empty")


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute change that the scheduled job's runs apply to the dimensions."""
    use_utc(spark)
    return write_dimension_history(Store(spark, new_work_dir(spark, "dimension-history"), raw_source=folder))[0]


def dq_daily_failures_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failures of every run of the scheduled job, with rows that fail run after run."""
    use_utc(spark)
    return failures_by_run(read_raw(spark, folder, "raw_transactions"), Masters.read(spark, folder))
