-- The values that a correlation matrix correlates: the label and every feature on each panel date.
SELECT portfolio_id, trade_date, ordinal,
       CASE WHEN kind = 'label' THEN target ELSE value END AS value
FROM feature_values JOIN direction_labels USING (portfolio_id, trade_date)
