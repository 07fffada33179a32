-- The bars whose versions disagree.
SELECT *, current_close / nullif(first_close, 0) AS close_ratio
FROM (
    SELECT symbol, trade_date, versions,
           count(DISTINCT [open_price, high_price, low_price, close_price, volume]) AS variants,
           max(close_price) FILTER (age = versions) AS first_close,
           max(close_price) FILTER (age = 1) AS current_close
    FROM bar_versions GROUP BY symbol, trade_date, versions
)
WHERE variants > 1
