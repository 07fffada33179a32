-- The accuracy of each month after the training rows, and so far.
SELECT *, right_rows / n_rows AS accuracy,
       sum(right_rows) OVER so_far / sum(n_rows) OVER so_far AS running_accuracy
FROM (
    SELECT portfolio_id, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           count(*) AS n_rows, count(*) FILTER (predicted = target) AS right_rows
    FROM score_history JOIN saved_models USING (portfolio_id)
    WHERE row_no >= train_rows GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY month_start)
