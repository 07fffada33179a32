-- Five rows per portfolio, with each symbol's cleaned form and whether any two of those are equal.
SELECT *, count(DISTINCT cleaned) OVER (PARTITION BY portfolio_id) < 5 AS rejected
FROM (
    SELECT portfolio_id, CAST(slot AS INTEGER) AS slot,
           [index_1, target_symbol, index_2, index_3, index_4][slot + 1] AS symbol,
           regexp_replace(symbol, '[^A-Za-z_]', '', 'g') AS cleaned
    FROM (SELECT *, unnest(range(5)) AS slot FROM portfolios)
)
