"""Reference SQL (DuckDB) for the reports in `timelines`, over the raw tables and the status log `statuses`."""

from __future__ import annotations

from innsight.plans import sql_text as q
from innsight.plans.reports_sql import SNAPSHOT_CTE, SNAPSHOT_ORDER
from innsight.plans.silver import with_clean_tables

BOOKING_PACE_BY_HOTEL_SQL = with_clean_tables(
    f"""
, days AS (
  SELECT unnest(range(min(date_trunc('month', landed_at)), max(checkin_date) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS day
  FROM clean_bookings),
known AS (
  SELECT day, b.* FROM days JOIN clean_bookings b ON b.landed_at::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY day, booking_id ORDER BY {SNAPSHOT_ORDER}) = 1)
SELECT hotel_id, date_trunc('month', checkin_date)::DATE AS stay_month,
       date_diff('month', day, date_trunc('month', checkin_date)::DATE)::INTEGER AS months_before,
       count(*) AS bookings, coalesce(sum(total_amount), 0) AS revenue
FROM known WHERE status = 'confirmed' AND checkin_date IS NOT NULL AND day <= date_trunc('month', checkin_date)
GROUP BY 1, 2, 3
"""
)

PAYMENT_TIMELINE_BY_BOOKING_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + """
, once AS (SELECT * FROM clean_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY landed_at, source_file) = 1)
SELECT * EXCLUDE (total_amount), total_amount - paid_to_date AS balance FROM (
SELECT b.booking_id, p.landed_at, p.source_file, count(*) AS payments_count,
       coalesce(sum(p.amount) FILTER (WHERE p.amount > 0), 0) AS received,
       coalesce(sum(p.amount) FILTER (WHERE p.amount < 0), 0) AS refunded,
       (SELECT coalesce(sum(e.amount), 0) FROM once e
        WHERE e.booking_id = b.booking_id AND (e.landed_at, e.source_file) <= (p.landed_at, p.source_file)) AS paid_to_date, b.total_amount
FROM snapshot b JOIN once p ON b.booking_id = p.booking_id
GROUP BY b.booking_id, b.total_amount, p.landed_at, p.source_file)
"""
)

CANCELLATION_LEAD_TIME_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + f"""
, changed AS (
  SELECT booking_id, max({q.parse_timestamp('changed_at')}) AS at FROM statuses WHERE status = 'cancelled' GROUP BY 1),
cancelled AS (
  SELECT b.source, date_diff('day', c.at::DATE, b.checkin_date::DATE)::INTEGER AS days_before, b.total_amount
  FROM snapshot b LEFT JOIN changed c ON b.booking_id = c.booking_id
  WHERE b.status = 'cancelled' AND b.checkin_date IS NOT NULL)
SELECT source, days_before, count(*) AS cancellations, coalesce(sum(total_amount), 0) AS lost_value,
       CASE WHEN days_before IS NOT NULL THEN
         (SELECT count(*) FILTER (WHERE l.days_before <= c.days_before) / count(l.days_before) FROM cancelled l
          WHERE l.source IS NOT DISTINCT FROM c.source) END AS late_share
FROM cancelled c GROUP BY source, days_before
"""
)

GUEST_RETENTION_BY_COHORT_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + """
, stays AS (
  SELECT customer_id, date_trunc('quarter', checkin_date)::DATE AS quarter FROM snapshot
  WHERE status = 'confirmed' AND checkin_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM clean_customers)),
firsts AS (SELECT customer_id, min(quarter) AS cohort FROM stays GROUP BY 1)
SELECT cohort, date_diff('quarter', cohort, quarter)::INTEGER AS quarters_after, count(DISTINCT customer_id) AS guests,
       count(DISTINCT customer_id) / (SELECT count(*) FROM firsts f WHERE f.cohort = firsts.cohort) AS retention
FROM stays JOIN firsts USING (customer_id) GROUP BY 1, 2
"""
)

CUSTOMER_EMAIL_CHANGES_SQL = f"""
WITH files AS (
  SELECT customer_id, landed_at, source_file, min(email) AS email
  FROM customers WHERE {q.blank_to_null('email')} IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2, 3),
steps AS (
  SELECT *, lag(email) OVER w AS before, row_number() OVER w AS i, count(*) OVER (PARTITION BY customer_id) AS n
  FROM files WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, source_file))
SELECT customer_id, max(email) FILTER (WHERE i = 1) AS first_email, max(email) FILTER (WHERE i = n) AS last_email,
       count(*) FILTER (WHERE email <> before) AS changes, max(landed_at) FILTER (WHERE email <> before) AS last_changed_at
FROM steps GROUP BY 1 HAVING changes > 0
"""

OVERBOOKING_REBOOKING_OPTIONS_SQL = with_clean_tables(
    SNAPSHOT_CTE
    + """
, stays AS (
  SELECT s.booking_id, s.room_id, s.checkin_date AS ci, s.checkout_date AS co, r.hotel_id, r.room_type_code
  FROM snapshot s JOIN clean_rooms r ON s.room_id = r.room_id
  WHERE s.status = 'confirmed' AND s.checkin_date IS NOT NULL AND s.checkout_date IS NOT NULL),
displaced AS (
  SELECT * FROM stays s WHERE EXISTS (
    SELECT 1 FROM stays o WHERE o.room_id = s.room_id AND o.booking_id < s.booking_id AND o.ci < s.co AND o.co > s.ci)),
free AS (
  SELECT d.booking_id, r.room_id FROM displaced d
  JOIN clean_rooms r ON r.hotel_id = d.hotel_id AND r.room_type_code = d.room_type_code AND r.room_id <> d.room_id
  WHERE NOT EXISTS (SELECT 1 FROM stays o WHERE o.room_id = r.room_id AND o.ci < d.co AND o.co > d.ci))
SELECT d.booking_id, d.hotel_id, d.room_id, d.ci AS checkin_date, d.co AS checkout_date,
       count(f.room_id) AS free_rooms, min(f.room_id) AS suggested_room_id
FROM displaced d LEFT JOIN free f ON d.booking_id = f.booking_id GROUP BY ALL
"""
)
