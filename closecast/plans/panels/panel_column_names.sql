-- The name of each of a portfolio's 25 panel columns.
SELECT portfolio_id, slot, measure, symbol, measure || '_' || cleaned AS column_name,
       count(*) OVER (PARTITION BY portfolio_id, measure, cleaned) > 1 AS clashes
FROM (SELECT *, unnest(['Open', 'High', 'Low', 'Close', 'Volume']) AS measure FROM portfolio_slots)
