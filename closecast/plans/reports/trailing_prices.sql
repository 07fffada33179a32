-- The price rows of the 30 days up to the default run date.
SELECT * EXCLUDE (target_symbol) FROM price_table
WHERE trade_date BETWEEN DATE '2024-01-30' AND DATE '2024-02-29'
