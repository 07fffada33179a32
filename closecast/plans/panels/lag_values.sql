-- One row per panel row and lag.
SELECT portfolio_id, trade_date, 3 * series + unnest([0, 1, 2]) AS lag_no, unnest(earlier) AS value
FROM (
    SELECT portfolio_id, trade_date, series,
           [lag(value, 1) OVER dates, lag(value, 2) OVER dates, lag(value, 3) OVER dates] AS earlier
    FROM measure_values
    WINDOW dates AS (PARTITION BY portfolio_id, series ORDER BY trade_date)
)
