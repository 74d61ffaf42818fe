"""DuckDB SQL stating what the jobs in :mod:`orderlake.plans.queries` return.

Each constant is a complete query over the extract tables registered as
views under their own names (``shop_customers``, ``shop_orders``,
``order_updates``).  The tests run the Spark job and the SQL on the same
tables and compare the results as multisets.  The SQL is written from the
rules, independently of the Spark code, so it checks the semantics rather
than repeating them.
"""

from __future__ import annotations

from orderlake.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TS_COLS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _nm(col: str) -> str:
    """The value, or NULL for NULL and the missing-value tokens."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


_ISO = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def _iso(col: str) -> str:
    """Lenient ISO parse; the hour check keeps DuckDB from rolling 24:00 over."""
    t = rf"regexp_replace({col}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
    core = f"replace(regexp_extract({t}, '{_ISO}', 1), 'T', ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '{_ISO}') "
        f"AND (length({core}) = 10 OR substr({core}, 12, 2) <= '23') "
        f"THEN try_cast(substr({core}, 1, 26) AS TIMESTAMP) END"
    )


def _strict(col: str) -> str:
    return (
        rf"CASE WHEN regexp_matches({col}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
        f"AND substr({col}, 12, 2) <= '23' THEN try_cast({col} AS TIMESTAMP) END"
    )


def _clean_customers_cte(source: str = "shop_customers") -> str:
    zip_ = _nm("customer_zip_code_prefix")
    return f"""
  SELECT {_nm('customer_id')} AS customer_id,
         {_nm('customer_unique_id')} AS customer_unique_id,
         CASE WHEN z IS NULL THEN NULL
              WHEN length(z) >= 5 THEN z
              WHEN left(z, 1) IN ('+', '-') THEN left(z, 1) || lpad(substr(z, 2), 4, '0')
              ELSE lpad(z, 5, '0') END AS customer_zip_code_prefix,
         upper({_nm('customer_city')}) AS customer_city,
         upper({_nm('customer_state')}) AS customer_state
  FROM (SELECT *, {zip_} AS z FROM {source})"""


def _clean_orders_cte(source: str = "shop_orders", parse=_iso, extra: str = "") -> str:
    ts = {c: f"{parse(_nm(c))}" for c in _TS_COLS}
    return f"""
  SELECT {_nm('order_id')} AS order_id,
         {_nm('customer_id')} AS customer_id,
         lower({_nm('order_status')}) AS order_status,
         {ts['order_purchase_timestamp']} AS order_purchase_timestamp,
         coalesce({ts['order_approved_at']}, {ts['order_purchase_timestamp']}) AS order_approved_at,
         {ts['order_delivered_carrier_date']} AS order_delivered_carrier_date,
         {ts['order_delivered_customer_date']} AS order_delivered_customer_date,
         {ts['order_estimated_delivery_date']} AS order_estimated_delivery_date{extra}
  FROM {source}"""


_ORDER_COLS = (
    "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"
)

_ENRICHED_CTE = f"""
c AS ({_clean_customers_cte()}),
o AS ({_clean_orders_cte()}),
merged AS (
  SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
  FROM o LEFT JOIN c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
)"""

CLEANED_CUSTOMERS_SQL = f"WITH c AS ({_clean_customers_cte()}) SELECT * FROM c"

CLEANED_ORDERS_SQL = f"WITH o AS ({_clean_orders_cte()}) SELECT * FROM o"

CLEANED_ORDERS_STRICT_SQL = f"WITH o AS ({_clean_orders_cte(parse=_strict)}) SELECT * FROM o"

ENRICHED_ORDERS_SQL = f"WITH {_ENRICHED_CTE} SELECT * FROM merged"

ENRICHED_ORDERS_SQL_EQUALITY_SQL = f"""
WITH c AS ({_clean_customers_cte()}),
o AS ({_clean_orders_cte()})
SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM o LEFT JOIN c ON o.customer_id = c.customer_id"""

ORDERS_WITHOUT_CUSTOMER_SQL = f"""
WITH c AS ({_clean_customers_cte()}),
o AS ({_clean_orders_cte()})
SELECT DISTINCT o.order_id, o.customer_id FROM o
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)"""

CUSTOMER_IDS_HELD_TWICE_SQL = f"""
WITH raw AS (SELECT customer_id AS raw_id, * FROM shop_customers),
c AS ({_clean_customers_cte('raw').replace('SELECT ', 'SELECT raw_id, ', 1)}),
rows_per_id AS (SELECT raw_id, count(*) AS record_count FROM raw GROUP BY raw_id),
versions AS (SELECT raw_id, count(*) AS version_count FROM (SELECT DISTINCT * FROM c) GROUP BY raw_id)
SELECT r.raw_id AS customer_id, r.record_count, v.version_count
FROM rows_per_id r JOIN versions v ON r.raw_id = v.raw_id
WHERE r.record_count >= 2"""

STATE_ROW_COUNTS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT customer_state, count(customer_unique_id) AS unique_customer_count
FROM merged GROUP BY customer_state"""

STATE_DISTINCT_COUNTS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT customer_state, count(DISTINCT customer_unique_id) AS unique_customer_count
FROM merged GROUP BY customer_state"""

STATE_BOTH_COUNTS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT customer_state, count(customer_unique_id) AS unique_customer_count,
       count(DISTINCT customer_unique_id) AS distinct_customer_count
FROM merged GROUP BY customer_state"""

TOP_FIVE_STATES_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT customer_state, count(customer_unique_id) AS unique_customer_count
FROM merged GROUP BY customer_state
ORDER BY unique_customer_count DESC, customer_state ASC NULLS LAST LIMIT 5"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT 'customers' AS stage, (SELECT count(*) FROM shop_customers) AS row_count
UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'merged', (SELECT count(*) FROM merged)
UNION ALL SELECT 'loaded', (SELECT count(*) FROM merged)"""

_CELLS = " UNION ALL ".join(
    f"SELECT order_id, '{c}' AS column_name, {c} AS raw_value FROM shop_orders" for c in _TS_COLS
)

BAD_TIMESTAMPS_SQL = f"""
WITH cells AS ({_CELLS})
SELECT DISTINCT order_id, column_name, raw_value FROM cells
WHERE {_nm('raw_value')} IS NOT NULL AND {_iso('raw_value')} IS NULL"""

TIMESTAMP_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count({_nm(c)}) AS present,
       count({_iso(_nm(c))}) AS parsed,
       count({_nm(c)}) - count({_iso(_nm(c))}) AS unparsable,
       {"count(CASE WHEN " + _iso(_nm(c)) + " IS NULL AND " + _iso(_nm("order_purchase_timestamp")) + " IS NOT NULL THEN 1 END)" if c == "order_approved_at" else "CAST(0 AS BIGINT)"} AS filled
FROM shop_orders"""
    for c in _TS_COLS
)

_UPSERT_CTE = f"""
base AS ({_clean_orders_cte(extra=", CAST(NULL AS TIMESTAMP) AS extracted_at, CAST(NULL AS VARCHAR) AS source_file")}),
upd AS ({_clean_orders_cte('order_updates', extra=", extracted_at, source_file")}),
rows_ AS (SELECT * FROM base UNION ALL SELECT * FROM upd),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY extracted_at DESC NULLS LAST, source_file DESC NULLS LAST,
             customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST,
             order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) AS rn
  FROM rows_
),
upserted AS (SELECT {_ORDER_COLS}, extracted_at FROM ranked WHERE rn = 1)"""

ORDERS_WITH_EXTRACTS_SQL = f"WITH {_UPSERT_CTE} SELECT * FROM upserted"

STATE_REPORT_WITH_EXTRACTS_SQL = f"""
WITH {_UPSERT_CTE},
c AS ({_clean_customers_cte()})
SELECT c.customer_state, count(c.customer_unique_id) AS unique_customer_count
FROM upserted u LEFT JOIN c ON u.customer_id IS NOT DISTINCT FROM c.customer_id
GROUP BY c.customer_state"""

DELIVERY_DELAY_BY_STATE_SQL = f"""
WITH {_ENRICHED_CTE},
d AS (
  SELECT customer_state,
         order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AS both_known,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                   CAST(order_delivered_customer_date AS DATE)) AS days
  FROM merged
)
SELECT customer_state,
       count(CASE WHEN both_known THEN 1 END) AS delivered_orders,
       count(CASE WHEN both_known AND days > 0 THEN 1 END) AS late_orders,
       CAST(coalesce(sum(CASE WHEN both_known AND days > 0 THEN days END), 0) AS BIGINT) AS days_late
FROM d GROUP BY customer_state"""

MONTHLY_ORDERS_BY_STATUS_SQL = f"""
WITH o AS ({_clean_orders_cte()})
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       order_status, count(DISTINCT order_id) AS orders
FROM o GROUP BY 1, 2"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH rows_ AS (
  SELECT order_id, NULL::TIMESTAMP AS moment, NULL::VARCHAR AS file, order_status FROM ({_clean_orders_cte()})
  UNION ALL
  SELECT order_id, extracted_at, source_file, order_status
  FROM ({_clean_orders_cte('order_updates', extra=', extracted_at, source_file')})),
moments AS (
  SELECT order_id, moment, order_status FROM rows_
  QUALIFY row_number() OVER (PARTITION BY order_id, moment ORDER BY file DESC NULLS LAST, order_status DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM moments WINDOW w AS (PARTITION BY order_id ORDER BY moment NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w)
SELECT order_id, row_number() OVER w AS version, order_status, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY moment NULLS FIRST)"""

CUSTOMER_COHORTS_SQL = f"""
WITH {_ENRICHED_CTE},
bought AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
  FROM merged WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after,
       count(*) AS active_customers, any_value(cohort_size) AS cohort_size
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, date_diff('month', cohort_month, month)"""

_ORDER_TIMES = """
min(order_purchase_timestamp) AS purchased, min(order_delivered_carrier_date) AS handed_over,
min(order_delivered_customer_date) AS delivered, min(order_estimated_delivery_date) AS promised"""

DAILY_OPEN_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, {_ORDER_TIMES},
         bool_or(trim(order_status, ' ') IN ('created', 'approved', 'invoiced', 'processing')) AS waits,
         bool_or(trim(order_status, ' ') = 'shipped') AS travels
  FROM ({_clean_orders_cte()}) WHERE order_id IS NOT NULL GROUP BY order_id),
days AS (
  SELECT unnest(generate_series(min(purchased)::DATE::TIMESTAMP, max(purchased)::DATE::TIMESTAMP, INTERVAL 1 DAY))::DATE AS order_date
  FROM o)
SELECT order_date,
       count(*) FILTER (purchased::DATE <= order_date
                        AND (handed_over::DATE > order_date OR (handed_over IS NULL AND waits))) AS waiting_orders,
       count(*) FILTER (handed_over::DATE <= order_date
                        AND (delivered::DATE > order_date OR (delivered IS NULL AND travels))) AS orders_under_way
FROM days CROSS JOIN o GROUP BY order_date"""

ORDER_HISTORY_FEATURES_SQL = f"""
WITH {_ENRICHED_CTE},
placed AS (
  SELECT customer_unique_id, order_id, {_ORDER_TIMES} FROM merged
  WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL
  GROUP BY 1, 2 HAVING min(order_purchase_timestamp) IS NOT NULL)
SELECT o.customer_unique_id, o.order_id, o.purchased AS purchased_at, count(e.order_id) AS earlier_orders,
       date_diff('day', max(e.purchased)::DATE, o.purchased::DATE)::INT AS days_since_previous,
       count(*) FILTER (e.delivered < o.purchased) AS known_deliveries,
       count(*) FILTER (e.delivered < o.purchased AND e.delivered::DATE > e.promised::DATE) AS known_late_deliveries
FROM placed o LEFT JOIN placed e ON e.customer_unique_id = o.customer_unique_id AND e.purchased < o.purchased
GROUP BY o.customer_unique_id, o.order_id, o.purchased"""

CUSTOMERS_WITH_PLACES_SQL = f"""
WITH c AS (
  SELECT * REPLACE (nullif(trim(customer_city, ' '), '') AS customer_city,
                    nullif(trim(customer_state, ' '), '') AS customer_state)
  FROM ({_clean_customers_cte()})),
coded AS (SELECT * FROM c WHERE regexp_full_match(customer_zip_code_prefix, '[0-9]{{5}}')),
cities AS (
  SELECT customer_zip_code_prefix AS zip, customer_city AS city FROM coded WHERE customer_city IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, customer_city) = 1),
states AS (
  SELECT customer_zip_code_prefix AS zip, customer_state AS state FROM coded WHERE customer_state IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, customer_state) = 1)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, coalesce(customer_city, city) AS customer_city,
       coalesce(customer_state, state) AS customer_state,
       customer_city IS NULL AND city IS NOT NULL AS city_filled, customer_state IS NULL AND state IS NOT NULL AS state_filled
FROM c LEFT JOIN cities ON cities.zip = customer_zip_code_prefix LEFT JOIN states ON states.zip = customer_zip_code_prefix"""
