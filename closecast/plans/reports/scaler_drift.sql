-- The scaled lags from each model's training day on.
SELECT portfolio_id, lag_no, feature, count(*) AS n_rows, avg(value) AS scaled_mean,
       stddev_pop(value) AS scaled_std, max(abs(value)) AS max_abs
FROM scaled_values JOIN saved_models USING (portfolio_id)
WHERE trade_date >= trained_on AND value IS NOT NULL
GROUP BY portfolio_id, lag_no, feature
