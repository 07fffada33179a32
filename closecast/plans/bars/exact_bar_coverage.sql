-- The exact counts that the coverage report estimates.
SELECT time_zone, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
       count(*) AS raw_rows, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, trade_date)) AS bars
FROM (SELECT *, CAST(timezone(time_zone, bar_ts) AS DATE) AS trade_date FROM daily_bars)
WHERE trade_date IS NOT NULL
GROUP BY ALL
