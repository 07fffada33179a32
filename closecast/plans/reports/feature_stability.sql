-- Each model input's label correlation during and after the training rows.
SELECT portfolio_id, input_no, feature,
       max(correlation) FILTER (training) AS train_corr,
       max(correlation) FILTER (NOT training) AS later_corr,
       train_corr * later_corr < 0 AS sign_flipped
FROM (
    SELECT portfolio_id, input_no, feature, row_no < train_rows AS training,
           CASE WHEN min(value) < max(value) AND min(target) < max(target)
                THEN corr(value, target) END AS correlation
    FROM score_history
    JOIN saved_models USING (portfolio_id)
    JOIN input_values USING (portfolio_id, trade_date)
    GROUP BY portfolio_id, input_no, feature, training
)
GROUP BY portfolio_id, input_no, feature
