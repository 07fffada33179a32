-- Whether each portfolio can be aligned and lagged.
WITH checked AS (
    SELECT portfolio_id, rejected, count(DISTINCT symbol) AS symbols,
           coalesce(list(symbol ORDER BY slot) FILTER (traded IS NULL), []) AS missing_symbols
    FROM portfolio_slots
    LEFT JOIN (
        SELECT DISTINCT symbol, true AS traded FROM current_bars
        WHERE trade_date >= DATE '2022-01-01'
    ) USING (symbol)
    GROUP BY portfolio_id, rejected
), counted AS (
    SELECT portfolio_id, count(trade_date) AS panel_rows
    FROM portfolios LEFT JOIN price_table USING (portfolio_id) GROUP BY portfolio_id
)
SELECT portfolio_id,
       CASE WHEN symbols < 5 THEN 'repeated_symbol'
            WHEN rejected THEN 'name_clash'
            WHEN len(missing_symbols) > 0 THEN 'missing_symbol'
            WHEN panel_rows < 4 THEN 'too_short'
            ELSE 'ok' END AS status,
       missing_symbols, panel_rows
FROM checked JOIN counted USING (portfolio_id)
