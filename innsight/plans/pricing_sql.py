"""Reference SQL (DuckDB) for the exactly defined steps of the price model.

The forest itself has no SQL statement; its tests check fit quality
instead. These constants restate the feature table, the hash split, the
encoder's slots and the nightly-rate report over the raw tables.
"""

from __future__ import annotations

from innsight.plans.silver import with_clean_tables

FEATURES_CTE = """
, features_all AS (
  SELECT b.booking_id, b.customer_id, b.hotel_id, b.room_id, b.checkin_date, b.checkout_date, b.total_amount,
         b.status, r.room_type_desc, r.max_occupancy, h.stars, h.country,
         date_sub('day', b.checkin_date, b.checkout_date)::INT AS duration_of_stay,
         month(b.checkin_date)::INT AS booking_month,
         (isodow(b.checkin_date) - 1)::INT AS day_of_week_checkin
  FROM clean_bookings b
  JOIN clean_rooms r ON b.room_id = r.room_id
  JOIN clean_hotels h ON b.hotel_id = h.hotel_id),
features AS (
  SELECT * FROM features_all
  WHERE duration_of_stay IS NOT NULL AND max_occupancy IS NOT NULL AND booking_month IS NOT NULL
    AND stars IS NOT NULL AND total_amount IS NOT NULL AND room_type_desc IS NOT NULL AND country IS NOT NULL
    AND duration_of_stay > 0 AND total_amount > 0),
split AS (
  SELECT *, (('0x' || substr(md5('42:' || booking_id), 1, 8))::UBIGINT % 100) < 20 AS is_test FROM features)
"""

BOOKING_FEATURES_SQL = with_clean_tables(FEATURES_CTE + "SELECT * FROM features")

TRAIN_TEST_SPLIT_SQL = with_clean_tables(FEATURES_CTE + "SELECT booking_id, is_test FROM split")

ONE_HOT_ENCODE_SQL = with_clean_tables(
    FEATURES_CTE
    + """
, train AS (SELECT * FROM split WHERE NOT is_test),
vals AS (
  SELECT DISTINCT 'room_type_desc' AS column_name, room_type_desc AS value FROM train
  UNION SELECT DISTINCT 'country', country FROM train
  UNION SELECT DISTINCT 'day_of_week_checkin', day_of_week_checkin::VARCHAR FROM train)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS slot
FROM vals
"""
)

NIGHTLY_RATE_BY_ROOM_TYPE_SQL = with_clean_tables(
    FEATURES_CTE
    + """
SELECT room_type_desc, stars, count(*) AS bookings,
       avg(total_amount::DOUBLE / duration_of_stay::DOUBLE) AS avg_nightly_rate,
       max(total_amount::DOUBLE / duration_of_stay::DOUBLE) AS max_nightly_rate
FROM features GROUP BY room_type_desc, stars
"""
)
