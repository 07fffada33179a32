-- Probabilities against outcomes, in ten bins.
SELECT CASE WHEN row_no < train_rows THEN 'train' ELSE 'test_to_date' END AS segment,
       CAST(least(floor(10 * probability), 9) AS INTEGER) AS bin_no,
       count(*) AS n_rows, count(DISTINCT portfolio_id) AS portfolio_count,
       avg(probability) AS mean_probability, avg(target) AS rise_rate,
       avg(pow(probability - target, 2)) AS mean_squared_error
FROM score_history JOIN saved_models USING (portfolio_id)
GROUP BY ALL
