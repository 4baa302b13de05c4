"""Reference SQL (DuckDB) for the reports in `reports` and `quality`.

Each constant restates one report over the raw tables (views named hotels,
rooms, customers, bookings and payments) and is used by the tests as an
independent check of the Spark code.
"""

from __future__ import annotations

from innsight.functions.parsing import BLANK_PATTERN
from innsight.plans import sql_text as q
from innsight.plans.silver import with_clean_tables

SNAPSHOT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "landed_at",
        "source_file",
        "booked_at",
        "customer_id",
        "hotel_id",
        "room_id",
        "checkin_date",
        "checkout_date",
        "total_amount",
        "currency",
        "status",
        "source",
        "special_requests",
    ]
)

SNAPSHOT_CTE = f"""
, snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY {SNAPSHOT_ORDER}) AS rn
    FROM clean_bookings)
  WHERE rn = 1)
"""

DAILY_CTE = """
, daily AS (
  SELECT CAST(checkin_date AS DATE) AS date, coalesce(sum(total_amount), 0) AS gross_revenue,
         count(*) AS bookings_count
  FROM clean_bookings WHERE status = 'confirmed' GROUP BY 1)
"""

BY_SOURCE_CTE = f"""
, by_source AS (
  SELECT source, count(*) AS total_bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         {q.rounded_percent("count(*) FILTER (WHERE status = 'cancelled')", "count(*)")} AS cancellation_rate_pct
  FROM clean_bookings GROUP BY source)
"""

BY_HOTEL_CANCEL_CTE = f"""
, by_hotel_cancel AS (
  SELECT hotel_id, count(*) AS total_bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         {q.rounded_percent("count(*) FILTER (WHERE status = 'cancelled')", "count(*)")} AS cancellation_rate_pct
  FROM clean_bookings GROUP BY hotel_id)
"""

COLLECTION_CTE = f"""
, booked AS (SELECT hotel_id, coalesce(sum(total_amount), 0) AS v FROM clean_bookings GROUP BY hotel_id),
paid AS (
  SELECT b.hotel_id, sum(p.amount) AS v
  FROM clean_bookings b JOIN clean_payments p ON b.booking_id = p.booking_id
  WHERE b.hotel_id IS NOT NULL GROUP BY b.hotel_id),
collection AS (
  SELECT booked.hotel_id, booked.v AS total_bookings_value, coalesce(paid.v, 0) AS total_payments_value,
         {q.safe_ratio("coalesce(paid.v, 0)", "booked.v")} AS collection_rate
  FROM booked LEFT JOIN paid ON booked.hotel_id = paid.hotel_id)
"""

ALERTS_CTE = """
, alerts AS (
  SELECT a.room_id, a.booking_id AS booking_id_1, b.booking_id AS booking_id_2,
         greatest(a.checkin_date, b.checkin_date) AS overlap_start,
         least(a.checkout_date, b.checkout_date) AS overlap_end
  FROM clean_bookings a JOIN clean_bookings b
    ON a.room_id = b.room_id AND a.booking_id < b.booking_id
   AND a.checkin_date < b.checkout_date AND a.checkout_date > b.checkin_date)
"""

OVERBOOKING_BY_HOTEL_CTE = """
, overbooking_hotels AS (
  SELECT r.hotel_id, count(*) AS alert_pairs, count(DISTINCT a.room_id) AS rooms_affected,
         coalesce(sum(date_sub('day', a.overlap_start, a.overlap_end)), 0)::BIGINT AS overlap_days
  FROM alerts a LEFT JOIN clean_rooms r ON a.room_id = r.room_id GROUP BY r.hotel_id)
"""

NIGHTLY_CTE = """
, stays AS (
  SELECT hotel_id, room_id, CAST(checkin_date AS DATE) AS d0, CAST(checkout_date AS DATE) AS d1
  FROM snapshot
  WHERE status = 'confirmed' AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL),
nights AS (
  SELECT hotel_id, room_id, unnest(range(d0::TIMESTAMP, d1::TIMESTAMP, INTERVAL 1 DAY))::DATE AS night
  FROM stays WHERE d1 > d0),
per_room AS (SELECT hotel_id, night, room_id, count(*) AS n FROM nights GROUP BY ALL),
nightly AS (
  SELECT hotel_id, night, count(room_id) AS occupied_rooms, sum(n)::BIGINT AS stays,
         count(*) FILTER (WHERE room_id IS NOT NULL AND n >= 2) AS double_booked_rooms
  FROM per_room GROUP BY hotel_id, night)
"""

MONTHLY_CTE = """
, monthly AS (
  SELECT hotel_id, date_trunc('month', checkin_date)::DATE AS month,
         coalesce(sum(total_amount), 0) AS gross_revenue, count(*) AS bookings_count
  FROM clean_bookings WHERE status = 'confirmed' GROUP BY 1, 2)
"""

CUSTOMER_VALUE_CTE = f"""
, customer_value AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, count(*) AS bookings_count,
         coalesce(sum(b.total_amount), 0) AS revenue_sum,
         {q.safe_ratio("coalesce(sum(b.total_amount), 0)", "count(*)")} AS avg_ticket
  FROM clean_bookings b JOIN clean_customers c ON b.customer_id = c.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.email)
"""

LATEST_BOOKING_SNAPSHOT_SQL = with_clean_tables(SNAPSHOT_CTE + "SELECT * FROM snapshot")

DUPLICATE_BOOKING_REPORT_SQL = """
SELECT booking_id, count(*) AS row_count, count(DISTINCT status) AS status_count,
       count(DISTINCT source_file) AS file_count, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM bookings GROUP BY booking_id HAVING count(*) >= 2
"""

CANCELLATION_RATE_BY_HOTEL_SQL = with_clean_tables(BY_HOTEL_CANCEL_CTE + "SELECT * FROM by_hotel_cancel")

DAILY_REVENUE_BY_CURRENCY_SQL = with_clean_tables(
    """
SELECT CAST(checkin_date AS DATE) AS date, currency, coalesce(sum(total_amount), 0) AS gross_revenue,
       count(*) AS bookings_count
FROM clean_bookings WHERE status = 'confirmed' GROUP BY 1, 2
"""
)

MONTHLY_REVENUE_BY_HOTEL_SQL = with_clean_tables(MONTHLY_CTE + "SELECT * FROM monthly")

BOOKING_PAYMENT_BALANCE_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + """
, once AS (SELECT payment_id, any_value(booking_id) AS booking_id, any_value(amount) AS amount
           FROM clean_payments GROUP BY payment_id),
per AS (SELECT booking_id, sum(amount) AS paid, count(*) AS n FROM once
        WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT s.booking_id, s.status, s.total_amount, coalesce(per.paid, 0) AS paid,
       coalesce(per.n, 0) AS payments_count, s.total_amount - coalesce(per.paid, 0) AS balance
FROM snapshot s LEFT JOIN per ON s.booking_id = per.booking_id
"""
)

OVERBOOKING_BY_HOTEL_SQL = with_clean_tables(ALERTS_CTE + OVERBOOKING_BY_HOTEL_CTE + "SELECT * FROM overbooking_hotels")

ROOM_INVENTORY_BY_HOTEL_SQL = with_clean_tables(
    """
SELECT hotel_id, room_type_desc, count(*) AS rooms, coalesce(sum(max_occupancy), 0)::BIGINT AS guest_capacity,
       count(*) FILTER (WHERE max_occupancy IS NULL) AS unknown_capacity
FROM clean_rooms GROUP BY 1, 2
"""
)

NIGHTLY_ROOM_OCCUPANCY_SQL = with_clean_tables(SNAPSHOT_CTE + NIGHTLY_CTE + "SELECT * FROM nightly")

OCCUPANCY_RATE_BY_HOTEL_MONTH_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + NIGHTLY_CTE
    + """
, room_hotels AS (SELECT hotel_id, count(*) AS rooms FROM clean_rooms GROUP BY hotel_id),
months AS (SELECT unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month),
sold AS (SELECT hotel_id, date_trunc('month', night)::DATE AS month, sum(occupied_rooms) AS occ
         FROM nightly WHERE hotel_id IS NOT NULL GROUP BY 1, 2)
SELECT h.hotel_id, m.month, h.rooms, h.rooms * day(last_day(m.month)) AS available_nights,
       coalesce(s.occ, 0)::BIGINT AS occupied_nights,
       coalesce(s.occ, 0)::DOUBLE / (h.rooms * day(last_day(m.month)))::DOUBLE AS occupancy_rate
FROM room_hotels h CROSS JOIN months m
LEFT JOIN sold s ON s.hotel_id = h.hotel_id AND s.month = m.month
"""
)

HOTEL_SCORECARD_SQL = with_clean_tables(
    MONTHLY_CTE
    + BY_HOTEL_CANCEL_CTE
    + COLLECTION_CTE
    + ALERTS_CTE
    + OVERBOOKING_BY_HOTEL_CTE
    + """
, first_hotel AS (
  SELECT hotel_id, hotel_name, country FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY landed_at NULLS FIRST,
           source_file NULLS FIRST, hotel_name NULLS FIRST, country NULLS FIRST) AS rn
    FROM clean_hotels) WHERE rn = 1),
revenue AS (SELECT hotel_id, sum(gross_revenue) AS v FROM monthly GROUP BY hotel_id)
SELECT h.hotel_id, h.hotel_name, h.country, coalesce(r.v, 0) AS confirmed_revenue,
       coalesce(c.cancellation_rate_pct, 0.0) AS cancellation_rate_pct,
       coalesce(k.collection_rate, 0.0) AS collection_rate, coalesce(o.alert_pairs, 0) AS alert_pairs
FROM first_hotel h
LEFT JOIN revenue r ON r.hotel_id = h.hotel_id
LEFT JOIN by_hotel_cancel c ON c.hotel_id = h.hotel_id
LEFT JOIN collection k ON k.hotel_id = h.hotel_id
LEFT JOIN overbooking_hotels o ON o.hotel_id = h.hotel_id
"""
)

PAYMENT_CURRENCY_MISMATCH_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + """
SELECT p.payment_id, p.booking_id, p.currency AS payment_currency, s.currency AS booking_currency, p.amount
FROM clean_payments p JOIN snapshot s ON p.booking_id = s.booking_id
WHERE p.currency IS DISTINCT FROM s.currency
"""
)

LATE_ARRIVAL_REPORT_SQL = with_clean_tables(
    """
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE checkout_date IS NOT NULL AND checkout_date + INTERVAL 31 DAY < landed_at) AS late_rows,
       max(CASE WHEN checkout_date + INTERVAL 31 DAY < landed_at
                THEN date_sub('day', checkout_date, landed_at) END)::BIGINT AS max_days_late
FROM clean_bookings GROUP BY source_file
"""
)

STAY_LENGTH_DISTRIBUTION_SQL = with_clean_tables(
    """
SELECT date_sub('day', checkin_date, checkout_date)::INT AS duration_of_stay, count(*) AS bookings,
       count(*)::DOUBLE / sum(count(*)) OVER ()::DOUBLE AS share
FROM clean_bookings WHERE checkin_date IS NOT NULL AND checkout_date IS NOT NULL GROUP BY 1
"""
)

SILVER_QUALITY_REPORT_SQL = with_clean_tables(
    f"""
, parsed AS (
  SELECT *, {q.parse_timestamp('checkin_date')} AS ci, {q.parse_timestamp('checkout_date')} AS co,
         {q.parse_amount('total_amount')} AS amt FROM bookings)
SELECT 'hotels' AS table_name, 'withdrawn' AS rule, count(*) FILTER (WHERE country = 'XX') AS rows FROM hotels
UNION ALL SELECT 'customers', 'blank_email',
  count(*) FILTER (WHERE email IS NOT NULL AND regexp_matches(email, '{BLANK_PATTERN}')) FROM customers
UNION ALL SELECT 'customers', 'duplicate', (SELECT count(*) FROM customers) - (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'rooms', 'duplicate', (SELECT count(*) FROM rooms) - (SELECT count(*) FROM clean_rooms)
UNION ALL SELECT 'rooms', 'bad_occupancy', count(*) FILTER (WHERE max_occupancy IS NULL) FROM clean_rooms
UNION ALL SELECT 'bookings', 'bad_checkin', count(*) FILTER (WHERE checkin_date IS NOT NULL AND ci IS NULL) FROM parsed
UNION ALL SELECT 'bookings', 'bad_checkout', count(*) FILTER (WHERE checkout_date IS NOT NULL AND co IS NULL) FROM parsed
UNION ALL SELECT 'bookings', 'swapped', count(*) FILTER (WHERE ci > co) FROM parsed
UNION ALL SELECT 'bookings', 'negative_total', count(*) FILTER (WHERE amt < 0) FROM parsed
UNION ALL SELECT 'bookings', 'bad_total', count(*) FILTER (WHERE total_amount IS NOT NULL AND amt IS NULL) FROM parsed
UNION ALL SELECT 'bookings', 'bad_currency',
  count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('EUR', 'USD', 'GBP')) FROM bookings
UNION ALL SELECT 'payments', 'bad_currency',
  count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('EUR', 'USD', 'GBP')) FROM payments
UNION ALL SELECT 'payments', 'orphan', count(*) FILTER (WHERE dq_orphan) FROM clean_payments
UNION ALL SELECT 'payments', 'over_amount', count(*) FILTER (WHERE dq_over_amount) FROM clean_payments
"""
)

ORPHAN_REFERENCES_REPORT_SQL = with_clean_tables(
    """
SELECT 'customer' AS reference, count(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
                        (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)) AS unknown_refs
FROM clean_bookings
UNION ALL
SELECT 'room', count(*) FILTER (WHERE room_id IS NULL),
       count(*) FILTER (WHERE room_id IS NOT NULL AND room_id NOT IN
                        (SELECT room_id FROM clean_rooms WHERE room_id IS NOT NULL))
FROM clean_bookings
UNION ALL
SELECT 'hotel', count(*) FILTER (WHERE hotel_id IS NULL),
       count(*) FILTER (WHERE hotel_id IS NOT NULL AND hotel_id NOT IN
                        (SELECT hotel_id FROM clean_hotels WHERE hotel_id IS NOT NULL))
FROM clean_bookings
"""
)

BOOKING_ROOM_HOTEL_MISMATCH_SQL = with_clean_tables(
    """
SELECT b.booking_id, b.room_id, b.hotel_id AS booking_hotel_id, r.hotel_id AS room_hotel_id
FROM clean_bookings b JOIN clean_rooms r ON b.room_id = r.room_id
WHERE b.hotel_id IS NULL OR b.hotel_id <> r.hotel_id
"""
)

HEADLINE_KPIS_SQL = with_clean_tables(
    DAILY_CTE
    + COLLECTION_CTE
    + """
SELECT (SELECT coalesce(sum(gross_revenue), 0) FROM daily) AS total_revenue,
       (SELECT coalesce(sum(bookings_count), 0) FROM daily) AS confirmed_bookings,
       (SELECT CASE WHEN sum(total_bookings_value) > 0
                    THEN sum(total_payments_value)::DOUBLE / sum(total_bookings_value)::DOUBLE
                    ELSE 0.0 END FROM collection) AS collection_rate
"""
)

KPI_SERIES_SQL = with_clean_tables(
    DAILY_CTE
    + BY_SOURCE_CTE
    + COLLECTION_CTE
    + """
, stacked AS (
  SELECT 'daily_revenue' AS series, strftime(date, '%Y-%m-%d') AS label, gross_revenue::DOUBLE AS value FROM daily
  UNION ALL SELECT 'cancellation_rate_by_source', source, cancellation_rate_pct FROM by_source
  UNION ALL SELECT 'collection_rate_by_hotel', hotel_id, collection_rate FROM collection)
SELECT series, (row_number() OVER (PARTITION BY series ORDER BY
         CASE WHEN series = 'daily_revenue' THEN label END ASC NULLS LAST,
         CASE WHEN series <> 'daily_revenue' THEN value END DESC NULLS LAST,
         label ASC NULLS LAST))::INT AS position, label, value
FROM stacked
"""
)

CUSTOMER_RANKING_SQL = with_clean_tables(
    CUSTOMER_VALUE_CTE
    + """
SELECT (row_number() OVER (ORDER BY revenue_sum DESC, customer_id))::INT AS rank, customer_id, bookings_count,
       revenue_sum, avg_ticket
FROM customer_value ORDER BY revenue_sum DESC, customer_id LIMIT 10
"""
)

OVERBOOKING_DETAIL_SQL = with_clean_tables(
    ALERTS_CTE
    + """
SELECT row_number() OVER (ORDER BY overlap_start, room_id, booking_id_1, booking_id_2, overlap_end) AS position, *
FROM alerts
"""
)

SAMPLED_REVENUE_ESTIMATE_SQL = with_clean_tables(
    """
SELECT date_trunc('month', checkin_date)::DATE AS month, count(*) AS sampled_rows,
       10.0 * coalesce(sum(total_amount), 0)::DOUBLE AS est_revenue
FROM clean_bookings
WHERE status = 'confirmed' AND checkin_date IS NOT NULL
  AND (('0x' || substr(md5('7:' || booking_id), 1, 8))::UBIGINT % 10) = 0
GROUP BY 1
"""
)

OVERBOOKING_CONFLICT_GROUPS_SQL = with_clean_tables(
    """
, nodes AS (
  SELECT DISTINCT room_id, booking_id, checkin_date, checkout_date,
         room_id || chr(31) || booking_id || chr(31) || strftime(checkin_date, '%Y-%m-%d %H:%M:%S') || chr(31)
           || strftime(checkout_date, '%Y-%m-%d %H:%M:%S') AS k
  FROM clean_bookings
  WHERE room_id IS NOT NULL AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL),
edges AS (
  SELECT DISTINCT a.k AS a, b.k AS b FROM nodes a JOIN nodes b
    ON a.room_id = b.room_id AND a.booking_id < b.booking_id
   AND a.checkin_date < b.checkout_date AND a.checkout_date > b.checkin_date),
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, src) AS (
  SELECT a, a FROM both_ways
  UNION SELECT w.b, r.src FROM reach r JOIN both_ways w ON r.node = w.a),
label AS (SELECT node, min(src) AS label FROM reach GROUP BY node),
members AS (SELECT l.label, n.* FROM label l JOIN nodes n ON n.k = l.node),
links AS (SELECT l.label, count(*) AS pairs FROM edges e JOIN label l ON l.node = e.a GROUP BY l.label)
SELECT any_value(m.room_id) AS room_id, min(m.checkin_date) AS group_start, max(m.checkout_date) AS group_end,
       count(DISTINCT m.booking_id) AS bookings, any_value(links.pairs) AS pairs
FROM members m JOIN links ON links.label = m.label
GROUP BY m.label
""",
    recursive=True,
)

REVPAR_BY_HOTEL_MONTH_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + """
, stays AS (
  SELECT hotel_id, CAST(checkin_date AS DATE) AS d0,
         date_diff('day', CAST(checkin_date AS DATE), CAST(checkout_date AS DATE)) AS n,
         CAST(total_amount * 100 AS BIGINT) AS cents
  FROM snapshot
  WHERE status = 'confirmed' AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL
    AND total_amount IS NOT NULL AND CAST(checkout_date AS DATE) > CAST(checkin_date AS DATE)),
per_night AS (
  SELECT hotel_id, CAST(d0 + to_days(CAST(k AS INTEGER)) AS DATE) AS night,
         cents // n + CASE WHEN k < cents % n THEN 1 ELSE 0 END AS c
  FROM (SELECT *, unnest(range(0, n)) AS k FROM stays)),
sold AS (SELECT hotel_id, date_trunc('month', night)::DATE AS month, count(*) AS sold, sum(c) AS cents
         FROM per_night WHERE hotel_id IS NOT NULL GROUP BY 1, 2),
room_hotels AS (SELECT hotel_id, count(*) AS rooms FROM clean_rooms GROUP BY hotel_id),
months AS (SELECT unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT h.hotel_id, m.month, h.rooms * day(last_day(m.month)) AS available_nights,
       coalesce(s.sold, 0) AS sold_nights, CAST(coalesce(s.cents, 0) AS DECIMAL(38,0)) / 100 AS room_revenue,
       CASE WHEN coalesce(s.sold, 0) > 0 THEN (CAST(s.cents AS DECIMAL(38,0)) / 100)::DOUBLE / s.sold ELSE 0.0 END AS adr,
       (CAST(coalesce(s.cents, 0) AS DECIMAL(38,0)) / 100)::DOUBLE / (h.rooms * day(last_day(m.month))) AS revpar
FROM room_hotels h CROSS JOIN months m
LEFT JOIN sold s ON s.hotel_id = h.hotel_id AND s.month = m.month
"""
)
