-- What became of each symbol's downloaded rows.
WITH downloaded AS (
    SELECT symbol, count(*) AS raw_rows, count(*) - count(DISTINCT bar_id) AS repeated_rows,
           count(DISTINCT bar_id) FILTER (bar_ts IS NULL) AS undated_bars
    FROM daily_bars GROUP BY symbol
), judged AS (
    SELECT *, list_count([open_price, high_price, low_price, close_price, volume]) = 5 AS complete,
           least(open_price, high_price, low_price, close_price) <= 0 OR volume < 0
           OR least(open_price, close_price) < low_price
           OR greatest(open_price, close_price) > high_price AS odd
    FROM bar_versions
)
SELECT symbol, raw_rows, repeated_rows, undated_bars,
       count(*) FILTER (age > 1) AS superseded_bars,
       count(*) FILTER (age = 1) AS current_bars,
       count(*) FILTER (age = 1 AND NOT complete) AS incomplete_bars,
       count(*) FILTER (age = 1 AND complete AND odd) AS implausible_bars,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM downloaded LEFT JOIN judged USING (symbol)
GROUP BY ALL
