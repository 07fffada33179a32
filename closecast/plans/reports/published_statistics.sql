-- The trailing statistics as the report shows them.
SELECT portfolio_id,
       round_even(avg_open * 10, 0) / 10 AS avg_open,
       round_even(avg_high * 10, 0) / 10 AS avg_high,
       round_even(avg_low * 10, 0) / 10 AS avg_low,
       round_even(avg_close * 10, 0) / 10 AS avg_close,
       format('{:,}', CAST(round_even(avg_volume, 0) AS BIGINT)) AS avg_volume,
       round_even(std_open * 10, 0) / 10 AS std_open,
       round_even(std_high * 10, 0) / 10 AS std_high,
       round_even(std_low * 10, 0) / 10 AS std_low,
       round_even(std_close * 10, 0) / 10 AS std_close,
       format('{:,}', CAST(round_even(std_volume, 0) AS BIGINT)) AS std_volume
FROM trailing_statistics
