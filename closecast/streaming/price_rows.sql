-- The price table as it is stored.
SELECT * EXCLUDE (target_symbol) FROM price_table
