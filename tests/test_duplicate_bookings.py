"""Booking ids in several rows. The bookings are made up for the tests."""

from innsight.plans.quality import duplicate_booking_report


def test_copies_are_counted_without_multiplying_the_rows(spark):
    rows = [("B1", "confirmed", "f1"), ("B1", None, "f2"), ("B1", "cancelled", "f2"), ("B2", None, "f1"), ("B2", None, "f1"), ("B3", "x", "f1")]
    bookings = spark.createDataFrame(rows, "booking_id string, status string, source_file string").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS landed_at"
    )
    report = duplicate_booking_report(bookings)
    found = {r.booking_id: (r.row_count, r.status_count, r.file_count) for r in report.collect()}
    assert found == {"B1": (3, 2, 2), "B2": (2, 0, 1)}
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
