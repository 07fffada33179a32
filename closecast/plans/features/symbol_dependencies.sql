-- How many portfolios and features use each symbol's measures.
SELECT symbol, measure, count(DISTINCT portfolio_id) AS portfolio_count,
       count(*) FILTER (kind = 'lag') AS lag_count,
       count(DISTINCT (portfolio_id, ordinal)) FILTER (kind = 'derived') AS derived_count
FROM (SELECT portfolio_id, ordinal, kind, unnest(lags) AS lag_no FROM manifest_entries)
JOIN lag_names USING (portfolio_id, lag_no)
WHERE portfolio_id NOT IN (SELECT portfolio_id FROM portfolio_slots WHERE rejected)
GROUP BY symbol, measure
