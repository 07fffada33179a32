-- Each model's accuracy from its training day on.
SELECT portfolio_id, count(*) AS n_rows, count(*) FILTER (predicted = target) AS right_rows,
       right_rows / n_rows AS accuracy, max(trade_date) AS last_date
FROM score_history JOIN saved_models USING (portfolio_id)
WHERE trade_date >= trained_on
GROUP BY portfolio_id
