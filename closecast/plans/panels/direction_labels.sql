-- Whether the target closed above its previous aligned close.
SELECT *, CAST(CASE WHEN close_price > previous_close THEN 1 ELSE 0 END AS BIGINT) AS target
FROM (
    SELECT portfolio_id, trade_date, close_price,
           lag(close_price) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS previous_close
    FROM price_table
)
