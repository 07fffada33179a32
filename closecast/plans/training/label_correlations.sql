-- The signed correlation of every manifest feature with the label.
SELECT portfolio_id, ordinal, feature, count(value) AS n_rows,
       CASE WHEN min(value) < max(value) AND count(DISTINCT target) FILTER (value IS NOT NULL) = 2
            THEN corr(value, target) END AS correlation
FROM feature_values JOIN direction_labels USING (portfolio_id, trade_date)
WHERE kind <> 'label'
GROUP BY portfolio_id, ordinal, feature
