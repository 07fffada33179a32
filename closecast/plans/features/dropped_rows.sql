-- The panel rows that miss the model table, and why.
SELECT portfolio_id, trade_date,
       CASE WHEN row_number() OVER (PARTITION BY portfolio_id ORDER BY trade_date) <= 3
                THEN 'warm_up'
            WHEN measured < 25 THEN 'missing_measure'
            WHEN lagged < 75 THEN 'missing_lag'
            WHEN scaled < 75 THEN 'missing_scaler'
            WHEN list_count(features) < len(features) THEN 'undefined_feature' END AS reason,
       CAST(len(features) - list_count(features) AS INTEGER) AS null_features
FROM replayed_features
JOIN (
    SELECT portfolio_id, trade_date, count(value) AS measured FROM measure_values GROUP BY ALL
) USING (portfolio_id, trade_date)
JOIN (
    SELECT portfolio_id, trade_date, count(unscaled) AS lagged, count(value) AS scaled
    FROM scaled_values GROUP BY ALL
) USING (portfolio_id, trade_date)
QUALIFY reason IS NOT NULL
