-- The current bars of the symbols that portfolios name, before the default run date.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, portfolio_count
FROM current_bars
JOIN (
    SELECT symbol, count(DISTINCT portfolio_id) AS portfolio_count FROM portfolio_slots GROUP BY ALL
) USING (symbol)
WHERE trade_date >= DATE '2022-01-01' AND trade_date < DATE '2024-02-29'
