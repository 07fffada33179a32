-- Each dated version of a bar once, with its rank from the newest.
SELECT symbol, trade_date, bar_id,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       row_number() OVER (
           PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC
       ) AS age,
       count(*) OVER (PARTITION BY symbol, trade_date) AS versions
FROM (SELECT DISTINCT *, CAST(timezone(time_zone, bar_ts) AS DATE) AS trade_date FROM daily_bars)
WHERE trade_date IS NOT NULL
