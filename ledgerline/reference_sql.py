"""Reference SQL (DuckDB dialect) stating what the read-only jobs return.

Each constant is a standalone query over the delivered tables registered as
views under their own names (``raw_transactions``, ``run_log``, ...).  The
test-suite runs them in DuckDB and compares the results with the Spark jobs of
the same name.  Timestamps are returned as naive UTC values.
"""

from __future__ import annotations

from ledgerline import schemas

# Unicode whitespace stripped from the ends of currency codes.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]"

_CURRENCY_STD = (
    f"CASE WHEN upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) = 'NTD' THEN 'TWD' "
    f"ELSE upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) END"
)

_AS_OF = "TIMESTAMPTZ '2026-03-02 00:00:00+00'"

RAW_COLS = (
    "txn_id, txn_time, amount, currency, account_id, customer_id, channel_id, "
    "merchant_id, txn_type, status, source_system, ingestion_time, run_id"
)


def _utc(col: str) -> str:
    return f"CAST(({col}) AT TIME ZONE 'UTC' AS TIMESTAMP)"


RAW_COLS_UTC = ", ".join(
    _utc(c) + f" AS {c}" if c in ("txn_time", "ingestion_time") else c
    for c in RAW_COLS.split(", ")
)


def _scored_batch(scope: str = "") -> str:
    """The scored batch: raw columns, currency_std and the eight pass flags.

    ``scope`` ("col, col, ") lists columns that split the rows into separate
    batches for the duplicate checks.
    """
    return f"""
b AS (
  SELECT {RAW_COLS}, {_CURRENCY_STD} AS currency_std,
         count(*) OVER (PARTITION BY {scope}txn_id, source_system) AS key_n,
         count(*) OVER (PARTITION BY {scope}account_id, txn_time, amount) AS sus_n
  FROM raw_transactions
),
acct AS (SELECT DISTINCT account_id FROM raw_accounts WHERE account_id IS NOT NULL),
chan AS (SELECT DISTINCT channel_id FROM raw_channels WHERE channel_id IS NOT NULL),
merc AS (SELECT DISTINCT merchant_id FROM raw_merchants WHERE merchant_id IS NOT NULL),
s AS (
  SELECT b.*,
    (txn_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
     AND account_id IS NOT NULL AND channel_id IS NOT NULL AND source_system IS NOT NULL) AS ok1,
    coalesce(amount > 0 AND amount < 5000000, false) AS ok2,
    coalesce(currency_std IN ('TWD', 'USD', 'JPY', 'EUR'), false) AS ok3,
    coalesce(txn_time <= {_AS_OF}, false) AS ok4,
    EXISTS (SELECT 1 FROM acct WHERE acct.account_id = b.account_id) AS ok5,
    EXISTS (SELECT 1 FROM chan WHERE chan.channel_id = b.channel_id) AS ok6,
    (NOT (source_system IS NOT DISTINCT FROM 'CC' OR txn_type IS NOT DISTINCT FROM 'purchase')
     OR EXISTS (SELECT 1 FROM merc WHERE merc.merchant_id = b.merchant_id)) AS ok7,
    key_n = 1 AS ok8,
    sus_n > 1 AS is_duplicate_suspect
  FROM b
),
r AS (
  SELECT s.*,
    CASE WHEN NOT ok1 THEN 'R001' WHEN NOT ok2 THEN 'R002' WHEN NOT ok3 THEN 'R003'
         WHEN NOT ok4 THEN 'R004' WHEN NOT ok5 THEN 'R005' WHEN NOT ok6 THEN 'R006'
         WHEN NOT ok7 THEN 'R007' WHEN NOT ok8 THEN 'R008' END AS rule_id,
    (ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6 AND ok7 AND ok8) AS ok
  FROM s
),
names AS (
  SELECT * FROM (VALUES
    ('R001', 'Required fields not null', 1),
    ('R002', 'Amount within valid range', 2),
    ('R003', 'Currency in allowlist', 3),
    ('R004', 'Transaction time not in future', 4),
    ('R005', 'Account FK exists', 5),
    ('R006', 'Channel FK exists', 6),
    ('R007', 'Merchant FK exists for card purchase', 7),
    ('R008', 'No duplicate txn_id+source in batch', 8)) t(rule_id, rule_name, n)
),
fact AS (SELECT * FROM r WHERE ok)
"""


SCORED_BATCH = _scored_batch()


def _failing(flag: str, extra: str = "") -> str:
    cols = RAW_COLS_UTC if not extra else RAW_COLS_UTC.replace("currency,", f"currency, {extra},")
    return f"WITH {SCORED_BATCH} SELECT {cols} FROM r WHERE NOT {flag}"


DQ_REQUIRED = _failing("ok1")
DQ_AMOUNT_RANGE = _failing("ok2")
DQ_CURRENCY = _failing("ok3", "currency_std")
DQ_NOT_FUTURE = _failing("ok4")
DQ_ACCOUNT_FK = _failing("ok5")
DQ_CHANNEL_FK = _failing("ok6")
DQ_MERCHANT_FK = _failing("ok7")
DQ_UNIQUE_KEY = _failing("ok8")

_FAILS = ", ".join(f"count(*) FILTER (WHERE NOT ok{i}) AS f{i}" for i in range(1, 9))
_PICK = " ".join(f"WHEN {i} THEN f{i}" for i in range(1, 9))

RULE_SUMMARY = f"""
WITH {SCORED_BATCH},
agg AS (SELECT count(*) AS total, {_FAILS} FROM r)
SELECT rule_id, rule_name, CAST(total AS BIGINT) AS total_cnt,
       CAST(CASE n {_PICK} END AS BIGINT) AS fail_cnt,
       CAST((((2000000 * CAST(CASE n {_PICK} END AS HUGEINT) + total) // (2 * total)) + 500) // 1000 / 1000.0
            AS DECIMAL(6,3)) AS fail_ratio
FROM agg, names WHERE total > 0
"""

FIRST_FAILURE = f"""
WITH {SCORED_BATCH}
SELECT {RAW_COLS_UTC}, r.rule_id, names.rule_name AS fail_reason
FROM r LEFT JOIN names USING (rule_id)
"""

DAILY_FAILURES = f"""
WITH {SCORED_BATCH},
d AS (SELECT CAST(txn_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total, {_FAILS} FROM r GROUP BY 1)
SELECT day, rule_id, CAST(total AS BIGINT) AS total_cnt, CAST(CASE n {_PICK} END AS BIGINT) AS fail_cnt
FROM d, names WHERE CASE n {_PICK} END > 0
"""

STAGE_COUNTS = f"""
WITH {SCORED_BATCH}
SELECT CAST(count(*) AS BIGINT) AS rows_raw, CAST(count(*) AS BIGINT) AS rows_stg,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rows_quarantine,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS rows_mart
FROM r
"""

EXCLUDE_QUARANTINED = f"""
WITH {SCORED_BATCH}
SELECT txn_id, {_utc('txn_time')} AS txn_time, amount, currency_std, account_id, customer_id,
       channel_id, merchant_id, txn_type, status, source_system, is_duplicate_suspect
FROM fact
"""

EXTRACT_FULL = f"SELECT {RAW_COLS_UTC} FROM raw_transactions"

EXTRACT_INCREMENTAL = (
    f"SELECT {RAW_COLS_UTC} FROM raw_transactions "
    "WHERE txn_time > TIMESTAMPTZ '2025-12-20 13:12:00.345678+00'"
)

CURRENCY_PROFILE = f"""
SELECT currency, {_CURRENCY_STD} AS currency_std, CAST(count(*) AS BIGINT) AS rows
FROM raw_transactions GROUP BY currency
"""

NAME_PROFILE = r"""
SELECT name, trim(regexp_replace(coalesce(name, ''), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ') AS name_std,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_customers GROUP BY name
"""

DUPLICATE_SUSPECT_GROUPS = f"""
SELECT account_id, {_utc('txn_time')} AS txn_time, amount, CAST(count(*) AS BIGINT) AS rows
FROM raw_transactions GROUP BY account_id, txn_time, amount HAVING count(*) >= 2
"""

DISTINCT_MASTER_KEYS = """
SELECT DISTINCT 'account' AS key_kind, account_id AS key_value FROM raw_accounts WHERE account_id IS NOT NULL
UNION ALL SELECT DISTINCT 'channel', channel_id FROM raw_channels WHERE channel_id IS NOT NULL
UNION ALL SELECT DISTINCT 'merchant', merchant_id FROM raw_merchants WHERE merchant_id IS NOT NULL
"""

ACCOUNT_FK_EXISTS = """
SELECT t.account_id,
       coalesce(t.account_id IN (SELECT account_id FROM raw_accounts WHERE account_id IS NOT NULL), false) AS in_master,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_transactions t GROUP BY t.account_id
"""

ACCOUNTS_IN_BATCH = """
SELECT account_id, customer_id, account_type, open_date, status, source_system,
       CAST(ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time, run_id
FROM raw_accounts a
WHERE EXISTS (SELECT 1 FROM raw_transactions t WHERE t.account_id = a.account_id)
"""


def _latest(table: str, key: str, cols: list[str]) -> str:
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in cols if c not in (key, "ingestion_time"))
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
      ORDER BY ingestion_time DESC, {ties}) AS rn
  FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1
"""


_CHANNEL_COLS = ["channel_id", "channel_name", "channel_type", "source_system", "ingestion_time", "run_id"]
_MERCHANT_COLS = ["merchant_id", "merchant_name", "mcc", "status", "source_system", "ingestion_time", "run_id"]
_CUSTOMER_COLS = [
    "customer_id", "name", "id_hash", "phone", "email", "risk_level",
    "source_system", "ingestion_time", "run_id",
]
_ACCOUNT_COLS = [
    "account_id", "customer_id", "account_type", "open_date", "status",
    "source_system", "ingestion_time", "run_id",
]

LATEST_CUSTOMER = (
    "SELECT customer_id, name, id_hash, phone, email, risk_level, source_system, "
    "CAST(ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time, run_id FROM ("
    + _latest("raw_customers", "customer_id", _CUSTOMER_COLS)
    + ")"
)

def _pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to 2 places, in integer arithmetic."""
    return (
        f"CAST(((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * nullif({whole}, 0))) / 100.0"
        " AS DECIMAL(5,2))"
    )


_FAILED = "count(*) FILTER (WHERE status = 'failed')"

_FACT_RATES = f"""
CAST(count(*) AS BIGINT) AS cnt, {_pct(_FAILED, 'count(*)')} AS fail_rate_pct
"""

KPI_OVERVIEW = f"""
WITH {SCORED_BATCH}
SELECT CAST(count(*) AS BIGINT) AS txn_cnt, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       {_pct(_FAILED, 'count(*)')} AS fail_rate_pct,
       {_utc('min(txn_time)')} AS min_txn_time, {_utc('max(txn_time)')} AS max_txn_time
FROM fact
"""

KPI_BY_SOURCE = f"""
WITH {SCORED_BATCH}
SELECT source_system, {_FACT_RATES} FROM fact GROUP BY source_system
ORDER BY cnt DESC, source_system
"""

KPI_DAILY_TREND = f"""
WITH {SCORED_BATCH}
SELECT CAST(txn_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS txn_cnt,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       {_pct(_FAILED, 'count(*)')} AS fail_rate_pct
FROM fact WHERE txn_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

KPI_MONTHLY_SEGMENTS = f"""
WITH {SCORED_BATCH},
channels AS ({_latest("raw_channels", "channel_id", _CHANNEL_COLS)}),
customers AS ({_latest("raw_customers", "customer_id", _CUSTOMER_COLS)}),
merchants AS ({_latest("raw_merchants", "merchant_id", _MERCHANT_COLS)})
SELECT CAST(date_trunc('month', f.txn_time AT TIME ZONE 'UTC') AS DATE) AS month, f.currency_std,
       h.channel_type, c.risk_level, m.mcc, CAST(count(*) AS BIGINT) AS txn_cnt,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount,
       {_pct("count(*) FILTER (WHERE f.status = 'failed')", 'count(*)')} AS fail_rate_pct,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers
FROM fact f
LEFT JOIN channels h ON h.channel_id = f.channel_id
LEFT JOIN customers c ON c.customer_id = f.customer_id
LEFT JOIN merchants m ON m.merchant_id = f.merchant_id
GROUP BY ALL
"""

KPI_TOP_TYPES = f"""
WITH {SCORED_BATCH}
SELECT txn_type, {_FACT_RATES} FROM fact GROUP BY txn_type
ORDER BY cnt DESC, txn_type ASC NULLS LAST LIMIT 12
"""

UNRESOLVED_FACT_KEYS = f"""
WITH {SCORED_BATCH},
cust AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
k AS (
  SELECT 'account' AS key_kind, account_id AS v, EXISTS (SELECT 1 FROM acct WHERE acct.account_id = fact.account_id) AS known FROM fact
  UNION ALL SELECT 'customer', customer_id, EXISTS (SELECT 1 FROM cust WHERE cust.customer_id = fact.customer_id) FROM fact
  UNION ALL SELECT 'channel', channel_id, EXISTS (SELECT 1 FROM chan WHERE chan.channel_id = fact.channel_id) FROM fact
  UNION ALL SELECT 'merchant', merchant_id, EXISTS (SELECT 1 FROM merc WHERE merc.merchant_id = fact.merchant_id) FROM fact
),
kinds AS (SELECT * FROM (VALUES ('account'), ('customer'), ('channel'), ('merchant')) t(key_kind))
SELECT kinds.key_kind,
       CAST(coalesce(sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN v IS NOT NULL AND NOT known THEN 1 ELSE 0 END), 0) AS BIGINT) AS unknown_key_rows
FROM kinds LEFT JOIN k USING (key_kind) GROUP BY kinds.key_kind
"""

ACCOUNT_OWNER_GAPS = f"""
WITH la AS ({_latest("raw_accounts", "account_id", _ACCOUNT_COLS)}),
dim_account AS (
  SELECT account_id, customer_id FROM la
  WHERE account_id IN (SELECT account_id FROM raw_transactions WHERE account_id IS NOT NULL)),
dim_customer AS (
  SELECT DISTINCT customer_id FROM raw_customers
  WHERE customer_id IN (SELECT customer_id FROM raw_transactions WHERE customer_id IS NOT NULL))
SELECT account_id, customer_id,
  CASE WHEN customer_id IS NULL THEN 'null owner'
       WHEN customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) THEN 'owner in no master'
       ELSE 'owner not in batch' END AS reason
FROM dim_account d
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = d.customer_id)
"""

# ---------------------------------------------------------------- history reports

_LARGEST_QUARANTINE_RUN = """
(SELECT run_id FROM run_log WHERE rows_quarantine IS NOT NULL
 ORDER BY rows_quarantine DESC, start_time DESC, run_id DESC LIMIT 1)
"""

_QUARANTINE_UTC = (
    "run_id, rule_id, fail_reason, txn_id, CAST(txn_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS txn_time, "
    "amount, currency, account_id, customer_id, channel_id, merchant_id, txn_type, status, source_system, "
    "CAST(ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time, "
    "CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at"
)

RUN_SLICE = f"SELECT {_QUARANTINE_UTC} FROM quarantine WHERE run_id = {_LARGEST_QUARANTINE_RUN}"

QUARANTINE_REASONS = f"""
SELECT rule_id, fail_reason, CAST(count(*) AS BIGINT) AS cnt FROM quarantine
WHERE run_id = {_LARGEST_QUARANTINE_RUN}
GROUP BY rule_id, fail_reason ORDER BY cnt DESC, rule_id, fail_reason
"""

_SAMPLE_COLS = (
    "rule_id, fail_reason, txn_id, txn_time, amount, currency, account_id, customer_id, "
    "channel_id, merchant_id, txn_type, status, source_system"
)

QUARANTINE_SAMPLE = f"""
SELECT rule_id, fail_reason, txn_id, CAST(txn_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS txn_time,
       amount, currency, account_id, customer_id, channel_id, merchant_id, txn_type, status, source_system
FROM quarantine WHERE run_id = {_LARGEST_QUARANTINE_RUN}
ORDER BY created_at DESC, {', '.join(c + ' ASC NULLS LAST' for c in _SAMPLE_COLS.split(', '))}
LIMIT 50
"""

DQ_REPORT = """
WITH run AS (
  SELECT run_id FROM run_log
  WHERE rows_raw IS NOT NULL AND run_id IN (SELECT run_id FROM dq_results)
  ORDER BY rows_raw DESC, start_time DESC, run_id DESC LIMIT 1)
SELECT rule_id, rule_name, CAST(total_cnt AS BIGINT) AS total_cnt, CAST(fail_cnt AS BIGINT) AS fail_cnt,
       CAST(fail_ratio * 100 AS DECIMAL(7,2)) AS fail_pct
FROM dq_results WHERE run_id IN (SELECT run_id FROM run)
ORDER BY fail_cnt DESC, rule_id
"""

RUN_DQ_STATUS = """
SELECT run_id, status, CAST(rows_raw AS BIGINT) AS rows_raw,
       CASE WHEN coalesce(rows_raw, 0) = 0 THEN 'no new data' ELSE 'results missing' END AS dq_status
FROM run_log WHERE run_id NOT IN (SELECT run_id FROM dq_results)
"""

RUN_HISTORY_AUDIT = """
WITH q AS (SELECT run_id, count(*) AS n FROM quarantine GROUP BY run_id),
d AS (SELECT run_id, count(*) AS n, max(total_cnt) AS mx FROM dq_results GROUP BY run_id)
SELECT l.run_id, CAST(rows_raw AS BIGINT) AS rows_raw, CAST(rows_quarantine AS BIGINT) AS rows_quarantine,
       CAST(coalesce(q.n, 0) AS BIGINT) AS quarantine_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS rule_rows,
       CAST(d.mx AS BIGINT) AS dq_total_cnt,
       coalesce(rows_quarantine = coalesce(q.n, 0) AND rows_raw = rows_stg
                AND rows_raw = rows_mart + rows_quarantine AND (d.mx IS NULL OR d.mx = rows_raw), false) AS consistent
FROM run_log l LEFT JOIN q USING (run_id) LEFT JOIN d USING (run_id)
WHERE status = 'success'
"""

_RECENT = """
(SELECT * FROM run_log ORDER BY start_time DESC, run_id ASC LIMIT {n})
"""

RECENT_RUNS = f"""
SELECT run_id, pipeline_name, CAST(start_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time,
       CAST(end_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS end_time, status,
       CAST(rows_raw AS BIGINT) AS rows_raw, CAST(rows_stg AS BIGINT) AS rows_stg,
       CAST(rows_quarantine AS BIGINT) AS rows_quarantine, CAST(rows_mart AS BIGINT) AS rows_mart,
       CAST(watermark_start AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark_start,
       CAST(watermark_end AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark_end, error_message
FROM {_RECENT.format(n=30)} ORDER BY start_time DESC, run_id ASC
"""

_METRICS = """
SELECT run_id, status, start_time, rows_quarantine,
       CAST(coalesce(rows_raw, 0) AS BIGINT) AS rows_raw, CAST(coalesce(rows_mart, 0) AS BIGINT) AS rows_mart,
       (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS duration_seconds,
       CASE WHEN coalesce(rows_raw, 0) = 0 THEN NULL
            ELSE 100.0 * coalesce(rows_mart, 0) / coalesce(rows_raw, 0) END AS pass_rate_pct
FROM {src}
"""

RUN_METRICS = (
    "SELECT run_id, status, rows_raw, rows_mart, CAST(duration_seconds AS DOUBLE) AS duration_seconds, "
    "CAST(pass_rate_pct AS DOUBLE) AS pass_rate_pct FROM ("
    + _METRICS.format(src="run_log")
    + ")"
)

FEATURED_RUN = f"""
WITH m AS ({_METRICS.format(src=_RECENT.format(n=30))})
SELECT run_id, status, CAST(start_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time, rows_raw, rows_mart,
       CAST(coalesce(pass_rate_pct, 0) AS DOUBLE) AS pass_rate_pct, CAST(duration_seconds AS DOUBLE) AS duration_seconds
FROM m
ORDER BY (status = 'success' AND rows_raw > 0) DESC,
         CASE WHEN status = 'success' AND rows_raw > 0 THEN rows_raw END DESC NULLS LAST,
         start_time DESC, run_id ASC
LIMIT 1
"""

SELECTABLE_RUNS = f"""
WITH n AS {_RECENT.format(n=200)}
SELECT run_id, CAST(start_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time, status,
       CAST(rows_raw AS BIGINT) AS rows_raw,
       strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+0000 | ' || status
         || ' | rows_raw=' || CAST(coalesce(rows_raw, 0) AS VARCHAR) || ' | ' || run_id AS label
FROM n WHERE status = 'success' AND coalesce(rows_raw, 0) > 0
ORDER BY rows_raw DESC, start_time DESC, run_id
"""

RUN_TREND = f"""
WITH m AS ({_METRICS.format(src=_RECENT.format(n=30))}),
ranked AS (SELECT *, row_number() OVER (ORDER BY start_time DESC, run_id ASC) AS rk FROM m),
rows AS (
  SELECT 'all' AS series, * FROM ranked
  UNION ALL SELECT 'last10', * FROM ranked WHERE rk <= 10)
SELECT series, run_id, CAST(start_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time, rows_raw,
       CAST(coalesce(rows_quarantine, 0) AS BIGINT) AS rows_quarantine, rows_mart,
       CAST(coalesce(pass_rate_pct, 0) AS DOUBLE) AS pass_rate_pct
FROM rows ORDER BY series, start_time ASC, run_id DESC
"""

WATERMARK_STATE = """
SELECT pipeline_name, CAST(last_watermark AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_watermark,
       CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM etl_state ORDER BY pipeline_name
"""

RUN_LOG_SINCE = """
SELECT run_id, pipeline_name, CAST(start_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time,
       CAST(end_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS end_time, status,
       CAST(watermark_start AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark_start,
       CAST(watermark_end AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark_end,
       CAST(rows_raw AS BIGINT) AS rows_raw, CAST(rows_stg AS BIGINT) AS rows_stg,
       CAST(rows_mart AS BIGINT) AS rows_mart, CAST(rows_quarantine AS BIGINT) AS rows_quarantine,
       error_message, CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM run_log WHERE pipeline_name = 'transactions' AND start_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

BATCH_WATERMARK = """
SELECT pipeline_name, CAST(last_watermark AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark_start,
  CAST(coalesce((SELECT max(txn_time) FROM raw_transactions t
                 WHERE s.last_watermark IS NULL OR t.txn_time > s.last_watermark), s.last_watermark)
       AT TIME ZONE 'UTC' AS TIMESTAMP) AS watermark_end
FROM etl_state s
"""

# ---------------------------------------------------------------- per-load reports

_PER_LOAD = _scored_batch("ingestion_time, run_id, ")

LOAD_RULE_RESULTS = f"""
WITH {_PER_LOAD},
agg AS (SELECT run_id, ingestion_time, count(*) AS total, {_FAILS} FROM r GROUP BY run_id, ingestion_time)
SELECT run_id, CAST(ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time, rule_id, rule_name,
       CAST(total AS BIGINT) AS total_cnt, CAST(CASE n {_PICK} END AS BIGINT) AS fail_cnt,
       CAST((((2000000 * CAST(CASE n {_PICK} END AS HUGEINT) + total) // (2 * total)) + 500) // 1000 / 1000.0
            AS DECIMAL(6,3)) AS fail_ratio
FROM agg, names
"""

LOAD_RECONCILIATION = f"""
WITH {_PER_LOAD}
SELECT run_id, CAST(ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time,
       CAST(count(*) AS BIGINT) AS rows_raw,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rows_quarantine,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS rows_mart
FROM r GROUP BY run_id, ingestion_time
"""

TRANSACTION_TRACE = f"""
WITH {_PER_LOAD},
g AS (SELECT txn_id, source_system, ingestion_time, run_id, {{'t': ingestion_time, 'id': run_id}} AS load,
             rule_id, ok FROM r),
k AS (
  SELECT txn_id, source_system, count(*) AS deliveries, count(DISTINCT load) AS loads,
         count(*) FILTER (WHERE NOT ok) AS rejected,
         max(load) FILTER (WHERE NOT ok) AS rejecting, max(load) FILTER (WHERE ok) AS kept, max(load) AS last
  FROM g GROUP BY txn_id, source_system)
SELECT k.txn_id, k.source_system, CAST(deliveries AS BIGINT) AS deliveries, CAST(loads AS BIGINT) AS loads,
       CAST(rejected AS BIGINT) AS rejected,
       (SELECT min(g.rule_id) FROM g WHERE g.txn_id IS NOT DISTINCT FROM k.txn_id
          AND g.source_system IS NOT DISTINCT FROM k.source_system AND g.load = k.rejecting) AS last_rule,
       kept.id AS fact_load_run_id, CAST(kept.t AT TIME ZONE 'UTC' AS TIMESTAMP) AS fact_ingestion_time,
       CASE WHEN kept IS NULL THEN 'rejected' WHEN kept = last THEN 'loaded' ELSE 'outdated' END AS outcome
FROM k
"""

# The scheduled clamped job: after run k the cursor is the greatest event time
# visible at load k that is not after load k's time.
LATE_ROWS_MISSED = """
WITH loads AS (
  SELECT ingestion_time, run_id, count(*) AS n FROM raw_transactions GROUP BY ingestion_time, run_id),
k AS (SELECT *, row_number() OVER (ORDER BY ingestion_time, run_id) AS k FROM loads),
c AS (
  SELECT k.*, (SELECT max(t.txn_time) FROM raw_transactions t
               WHERE t.ingestion_time <= k.ingestion_time AND t.txn_time <= k.ingestion_time) AS cursor_after
  FROM k),
b AS (SELECT *, lag(cursor_after) OVER (ORDER BY k) AS cursor_before FROM c)
SELECT b.run_id, CAST(b.ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time,
       CAST(b.n AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM raw_transactions t
             WHERE t.ingestion_time = b.ingestion_time AND t.run_id = b.run_id
               AND b.cursor_before IS NOT NULL
               AND (t.txn_time IS NULL OR t.txn_time <= b.cursor_before)) AS BIGINT) AS missed_rows,
       CAST(b.cursor_before AT TIME ZONE 'UTC' AS TIMESTAMP) AS cursor_before
FROM b
"""

# ---------------------------------------------------------------- sinks, cursors, layers

_TS = "CAST({c} AT TIME ZONE 'UTC' AS TIMESTAMP)"
_CURSOR = "TIMESTAMPTZ '2025-12-20 13:12:00.345678+00'"

STAMP_LINEAGE = """
SELECT channel_id, channel_name, channel_type, 'REF' AS source_system,
       TIMESTAMP '2026-03-01 00:00:00' AS ingestion_time, 'load-2' AS run_id
FROM raw_channels
"""

_MERCHANT_COLS = ["merchant_id", "merchant_name", "mcc", "status", "source_system", "ingestion_time", "run_id"]

KEYED_UPSERT = f"""
WITH t AS ({_latest("(SELECT * FROM raw_merchants WHERE ingestion_time < TIMESTAMPTZ '2026-01-01 00:00:00+00')", "merchant_id", _MERCHANT_COLS)}),
u AS ({_latest("(SELECT * FROM raw_merchants WHERE ingestion_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00')", "merchant_id", _MERCHANT_COLS)})
SELECT coalesce(u.merchant_id, t.merchant_id) AS merchant_id,
       CASE WHEN u.merchant_id IS NOT NULL THEN u.merchant_name ELSE t.merchant_name END AS merchant_name,
       CASE WHEN u.merchant_id IS NOT NULL THEN u.mcc ELSE t.mcc END AS mcc,
       CASE WHEN u.merchant_id IS NOT NULL THEN u.status ELSE t.status END AS status
FROM t FULL OUTER JOIN u ON t.merchant_id = u.merchant_id
"""

APPEND_SINK = f"""
SELECT customer_id, name, id_hash, phone, email, risk_level, source_system,
       {_TS.format(c="ingestion_time")} AS ingestion_time, run_id
FROM raw_customers
"""

WATERMARK_RESET = f"""
SELECT pipeline_name, {_TS.format(c="last_watermark")} AS last_watermark, {_TS.format(c="updated_at")} AS updated_at
FROM etl_state WHERE pipeline_name <> 'transactions'
"""

CLAMPED_CURSORS = f"""
WITH nxt AS (
  SELECT max(txn_time) AS m FROM raw_transactions t, etl_state s
  WHERE s.pipeline_name = 'transactions'
    AND (s.last_watermark IS NULL OR t.txn_time > s.last_watermark) AND t.txn_time <= {_AS_OF})
SELECT pipeline_name,
       {_TS.format(c="CASE WHEN pipeline_name = 'transactions' THEN coalesce((SELECT m FROM nxt), last_watermark) ELSE last_watermark END")} AS last_watermark
FROM etl_state
"""

RESET_RUN_CURSORS = f"""
SELECT pipeline_name, {_TS.format(c="last_watermark")} AS last_watermark FROM etl_state
WHERE pipeline_name <> 'transactions'
UNION ALL
SELECT 'transactions', {_TS.format(c="max(txn_time)")} FROM raw_transactions
"""

CURSOR_ADVANCE = f"""
WITH c AS (SELECT last_watermark AS ws FROM etl_state WHERE pipeline_name = 'transactions'),
r1 AS (
  SELECT 1 AS run_no, c.ws,
         (SELECT max(txn_time) FROM raw_transactions WHERE c.ws IS NULL OR txn_time > c.ws) AS mx,
         (SELECT count(*) FROM raw_transactions WHERE c.ws IS NULL OR txn_time > c.ws) AS n
  FROM c),
s1 AS (SELECT *, CASE WHEN n > 0 AND mx IS NOT NULL THEN mx ELSE ws END AS stored FROM r1),
r2 AS (
  SELECT 2 AS run_no, s1.stored AS ws,
         (SELECT max(txn_time) FROM raw_transactions WHERE s1.stored IS NULL OR txn_time > s1.stored) AS mx,
         (SELECT count(*) FROM raw_transactions WHERE s1.stored IS NULL OR txn_time > s1.stored) AS n
  FROM s1),
s2 AS (SELECT *, CASE WHEN n > 0 AND mx IS NOT NULL THEN mx ELSE ws END AS stored FROM r2)
SELECT CAST(run_no AS INTEGER) AS run_no, {_TS.format(c="ws")} AS watermark_start,
       {_TS.format(c="coalesce(mx, ws)")} AS watermark_end, CAST(n AS BIGINT) AS rows_raw,
       {_TS.format(c="stored")} AS stored
FROM (SELECT run_no, ws, mx, n, stored FROM s1 UNION ALL SELECT run_no, ws, mx, n, stored FROM s2)
"""

PURGE_COUNTS = f"""
WITH r AS {_LARGEST_QUARANTINE_RUN}
SELECT 'quarantine' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE run_id IS DISTINCT FROM (SELECT run_id FROM r)) AS BIGINT) AS rows_after
FROM quarantine
UNION ALL
SELECT 'dq_results', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE run_id IS DISTINCT FROM (SELECT run_id FROM r)) AS BIGINT)
FROM dq_results
"""

RESET_RAW_COUNTS = """
SELECT 'raw_transactions' AS table_name, CAST(0 AS BIGINT) AS rows
UNION ALL SELECT 'raw_customers', 0 UNION ALL SELECT 'raw_accounts', 0
UNION ALL SELECT 'raw_merchants', 0 UNION ALL SELECT 'raw_channels', 0
UNION ALL SELECT 'run_log', count(*) FROM run_log
UNION ALL SELECT 'dq_results', count(*) FROM dq_results
UNION ALL SELECT 'quarantine', count(*) FROM quarantine
UNION ALL SELECT 'etl_state', count(*) FROM etl_state
"""

LANDED_LOADS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, run_id, CAST(ingestion_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingestion_time, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t} WHERE run_id IS NOT NULL AND ingestion_time IS NOT NULL "
    "GROUP BY run_id, ingestion_time"
    for t in ("raw_transactions", "raw_customers", "raw_accounts", "raw_merchants", "raw_channels")
)

RULE_SUMMARY_BY_SOURCE = f"""
WITH {SCORED_BATCH},
agg AS (SELECT source_system, count(*) AS total, {_FAILS} FROM r GROUP BY source_system)
SELECT source_system, rule_id, rule_name, CAST(total AS BIGINT) AS total_cnt,
       CAST(CASE n {_PICK} END AS BIGINT) AS fail_cnt,
       CAST((((2000000 * CAST(CASE n {_PICK} END AS HUGEINT) + total) // (2 * total)) + 500) // 1000 / 1000.0
            AS DECIMAL(6,3)) AS fail_ratio
FROM agg, names
"""

# ---------------------------------------------------------------- features, restatements, alerts, profile

ACCOUNT_ACTIVITY = f"""
WITH {SCORED_BATCH},
e AS (
  SELECT f.txn_id, f.source_system, f.account_id, f.merchant_id, f.txn_time, p.txn_time AS t, p.amount AS a,
         p.status AS s, p.merchant_id AS m,
         coalesce(p.txn_time >= f.txn_time - INTERVAL 24 HOUR, false) AS day,
         coalesce(p.txn_time >= f.txn_time - INTERVAL 720 HOUR, false) AS month
  FROM fact f LEFT JOIN fact p ON p.account_id = f.account_id AND p.txn_time < f.txn_time)
SELECT txn_id, source_system, account_id, {_utc("txn_time")} AS txn_time,
       CAST(count(*) FILTER (WHERE day) AS BIGINT) AS cnt_24h,
       CAST(coalesce(sum(a) FILTER (WHERE day), 0) AS DECIMAL(28,2)) AS amount_24h,
       CAST(count(*) FILTER (WHERE month) AS BIGINT) AS cnt_30d,
       CAST(coalesce(sum(a) FILTER (WHERE month), 0) AS DECIMAL(28,2)) AS amount_30d,
       CAST(count(*) FILTER (WHERE month AND s = 'failed') AS BIGINT) AS failed_30d,
       (epoch_us(txn_time) - epoch_us(max(t))) / 1000000.0::DOUBLE AS seconds_since_last,
       CASE WHEN merchant_id IS NOT NULL THEN count(*) FILTER (WHERE m = merchant_id) = 0 END AS new_merchant
FROM e GROUP BY txn_id, source_system, account_id, merchant_id, txn_time
"""

# Builds the whole fact as it stands after every load, and compares neighbours.
RESTATED_DAYS = f"""
WITH {_PER_LOAD},
loads AS (SELECT *, row_number() OVER (ORDER BY ingestion_time, run_id) AS k
          FROM (SELECT DISTINCT ingestion_time, run_id FROM raw_transactions)),
v AS (SELECT f.txn_id, f.source_system, f.amount, f.status, CAST(f.txn_time AT TIME ZONE 'UTC' AS DATE) AS day, k
      FROM fact f JOIN loads USING (ingestion_time, run_id)),
state AS (SELECT l.k, v.* EXCLUDE (k) FROM loads l JOIN v ON v.k <= l.k
          QUALIFY row_number() OVER (PARTITION BY l.k, txn_id, source_system ORDER BY v.k DESC) = 1),
daily AS (SELECT k, day, count(*) AS n, sum(amount) AS a, count(*) FILTER (WHERE status = 'failed') AS f
          FROM state GROUP BY k, day),
every AS (SELECT l.k, l.run_id, l.ingestion_time, d.day, coalesce(n, 0) AS n, coalesce(a, 0) AS a, coalesce(f, 0) AS f
          FROM loads l CROSS JOIN (SELECT DISTINCT day FROM v) d LEFT JOIN daily ON daily.k = l.k AND daily.day = d.day),
c AS (SELECT *, n - lag(n, 1, 0) OVER w AS dn, a - lag(a, 1, 0) OVER w AS da, f - lag(f, 1, 0) OVER w AS df
      FROM every WINDOW w AS (PARTITION BY day ORDER BY k))
SELECT run_id, {_utc("ingestion_time")} AS ingestion_time, day, CAST(n AS BIGINT) AS txn_cnt,
       CAST(a AS DECIMAL(28,2)) AS total_amount, CAST(f AS BIGINT) AS failed_cnt, CAST(dn AS BIGINT) AS txn_cnt_change,
       CAST(da AS DECIMAL(28,2)) AS total_amount_change, CAST(df AS BIGINT) AS failed_cnt_change
FROM c WHERE dn <> 0 OR da <> 0 OR df <> 0
"""

RULE_ALERTS = f"""
WITH r AS (
  SELECT d.run_id, rule_id, pipeline_name, start_time, total_cnt, fail_cnt,
         row_number() OVER (PARTITION BY pipeline_name, rule_id ORDER BY start_time, d.run_id) AS k
  FROM dq_results d JOIN run_log l ON l.run_id = d.run_id),
h AS (
  SELECT r.*, (SELECT CAST(sum(b.fail_cnt) AS DOUBLE) / nullif(sum(b.total_cnt), 0) FROM r b
               WHERE b.pipeline_name = r.pipeline_name AND b.rule_id = r.rule_id AND b.k < r.k AND b.k >= r.k - 30) AS p
  FROM r),
x AS (SELECT *, p * total_cnt AS expected_cnt, p * total_cnt + 3 * sqrt(greatest(p * total_cnt * (1 - p), 0)) AS limit_cnt FROM h)
SELECT run_id, rule_id, pipeline_name, {_utc("start_time")} AS start_time, CAST(total_cnt AS BIGINT) AS total_cnt,
       CAST(fail_cnt AS BIGINT) AS fail_cnt, expected_cnt, CASE WHEN p IS NOT NULL THEN limit_cnt END AS limit_cnt,
       coalesce(p IS NOT NULL AND fail_cnt > limit_cnt, false) AS alert
FROM x
"""


def _column_profile(table: str, column: str, kind: str) -> str:
    """The profile of one column; ``kind`` is its Spark type name."""
    shown = {"timestamp": "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"}.get(kind, "CAST({} AS VARCHAR)").format
    blank = f"count(*) FILTER (WHERE regexp_full_match({column}, '{_WS}*'))" if kind == "string" else "0"
    top = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) - count({column}) AS null_cnt, {blank} AS blank_cnt, count(DISTINCT {column}) AS distinct_cnt,
       {shown(f"min({column})")} AS min_value, {shown(f"max({column})")} AS max_value,
       (SELECT {shown(column)} {top}) AS top_value, coalesce((SELECT count(*) {top}), 0) AS top_cnt
FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile(table, f.name, f.dataType.typeName()) for table, schema in schemas.RAW.items() for f in schema
)


# Job name -> reference SQL.
BY_JOB = {
    "account_activity_features": ACCOUNT_ACTIVITY,
    "kpi_restatements": RESTATED_DAYS,
    "dq_alerts": RULE_ALERTS,
    "raw_profile": COLUMN_PROFILES,
    "kpi_monthly_segments": KPI_MONTHLY_SEGMENTS,
    "extract_full": EXTRACT_FULL,
    "extract_incremental": EXTRACT_INCREMENTAL,
    "standardize_currency": CURRENCY_PROFILE,
    "standardize_name": NAME_PROFILE,
    "duplicate_suspects": DUPLICATE_SUSPECT_GROUPS,
    "dq_required": DQ_REQUIRED,
    "dq_amount_range": DQ_AMOUNT_RANGE,
    "dq_currency": DQ_CURRENCY,
    "dq_not_future": DQ_NOT_FUTURE,
    "dq_account_fk": DQ_ACCOUNT_FK,
    "dq_channel_fk": DQ_CHANNEL_FK,
    "dq_merchant_fk": DQ_MERCHANT_FK,
    "dq_unique_key": DQ_UNIQUE_KEY,
    "dq_summary": RULE_SUMMARY,
    "dq_first_failure": FIRST_FAILURE,
    "dq_daily_failures": DAILY_FAILURES,
    "stage_counts": STAGE_COUNTS,
    "exclude_quarantined": EXCLUDE_QUARANTINED,
    "distinct_keys": DISTINCT_MASTER_KEYS,
    "fk_exists": ACCOUNT_FK_EXISTS,
    "masters_in_batch": ACCOUNTS_IN_BATCH,
    "latest_per_key": LATEST_CUSTOMER,
    "kpi_overview": KPI_OVERVIEW,
    "kpi_by_source": KPI_BY_SOURCE,
    "kpi_daily_trend": KPI_DAILY_TREND,
    "kpi_top_types": KPI_TOP_TYPES,
    "unresolved_fact_keys": UNRESOLVED_FACT_KEYS,
    "account_owner_gaps": ACCOUNT_OWNER_GAPS,
    "run_slice": RUN_SLICE,
    "quarantine_reasons": QUARANTINE_REASONS,
    "quarantine_sample": QUARANTINE_SAMPLE,
    "dq_report": DQ_REPORT,
    "run_dq_status": RUN_DQ_STATUS,
    "run_history_audit": RUN_HISTORY_AUDIT,
    "recent_runs": RECENT_RUNS,
    "run_metrics": RUN_METRICS,
    "featured_run": FEATURED_RUN,
    "selectable_runs": SELECTABLE_RUNS,
    "run_trend": RUN_TREND,
    "watermark_state": WATERMARK_STATE,
    "table_scan": RUN_LOG_SINCE,
    "batch_watermark": BATCH_WATERMARK,
    "stamp_lineage": STAMP_LINEAGE,
    "keyed_upsert": KEYED_UPSERT,
    "append_sink": APPEND_SINK,
    "watermark_reset": WATERMARK_RESET,
    "incremental_run_clamped": CLAMPED_CURSORS,
    "watermark_reset_run": RESET_RUN_CURSORS,
    "watermark_advance": CURSOR_ADVANCE,
    "purge_run": PURGE_COUNTS,
    "reset_raw": RESET_RAW_COUNTS,
    "raw_land": LANDED_LOADS,
    "dq_summary_by_source": RULE_SUMMARY_BY_SOURCE,
}

# Multi-load and streaming jobs -> reference SQL (they live outside ``jobs``).
BY_SEQUENCE_JOB = {
    "stream_dq_results": LOAD_RULE_RESULTS,
    "run_reconciliation": LOAD_RECONCILIATION,
    "late_rows_missed": LATE_ROWS_MISSED,
    "transaction_trace": TRANSACTION_TRACE,
}
