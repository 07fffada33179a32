-- What the CSV export of each portfolio's model table holds.
SELECT portfolio_id, ['FECHA', 'Target'] || names AS header,
       count(trade_date) AS data_rows, count(*) FILTER (target = 1) AS rises,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM (
    SELECT portfolio_id,
           coalesce(list(feature ORDER BY ordinal) FILTER (feature <> 'Target'), []) AS names
    FROM saved_manifests SEMI JOIN price_table USING (portfolio_id) GROUP BY portfolio_id
)
LEFT JOIN model_table USING (portfolio_id)
GROUP BY portfolio_id, names
