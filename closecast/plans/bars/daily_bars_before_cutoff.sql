-- The downloaded rows that had landed by the default cutoff.
SELECT * FROM daily_bars WHERE fetched_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
