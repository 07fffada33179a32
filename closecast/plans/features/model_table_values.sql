-- Every value of the model table, under the family and month whose quantiles it enters.
SELECT coalesce('formula_' || formula, 'lag') AS family,
       CAST(date_trunc('month', trade_date) AS DATE) AS month_start, value
FROM feature_values SEMI JOIN model_table USING (portfolio_id, trade_date)
WHERE kind <> 'label'
