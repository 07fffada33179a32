-- The last row of each portfolio's price table.
SELECT * EXCLUDE (target_symbol) FROM price_table
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY portfolio_id)
