-- The mean and scale of each lag.
SELECT portfolio_id, lag_no, feature, count(value) AS n_rows, avg(value) AS mean_value,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale_value
FROM lag_values JOIN lag_names USING (portfolio_id, lag_no)
GROUP BY portfolio_id, lag_no, feature
