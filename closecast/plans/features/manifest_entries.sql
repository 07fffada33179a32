-- Each manifest name of a known portfolio with its kind, its formula and the lags that it reads.
SELECT m.portfolio_id, ordinal, m.feature,
       CASE WHEN m.feature = 'Target' THEN 'label'
            WHEN lag_no IS NOT NULL THEN 'lag'
            WHEN seed IS NOT NULL THEN 'derived'
            ELSE 'unknown' END AS kind,
       formula, seed, coalesce(lags, [lag_no]) AS lags
FROM saved_manifests m
SEMI JOIN portfolios p ON p.portfolio_id = m.portfolio_id
LEFT JOIN (SELECT portfolio_id, feature, min(lag_no) AS lag_no FROM lag_names GROUP BY ALL) l
    ON l.portfolio_id = m.portfolio_id AND l.feature = m.feature
LEFT JOIN (SELECT *, unnest([1, 2, 3]) AS formula FROM seed_triples)
    ON m.feature = 'feature_' || formula || '_' || seed
