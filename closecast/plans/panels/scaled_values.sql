-- Each lag value standardised by the saved scaler, or null.
SELECT portfolio_id, trade_date, lag_no, feature, value AS unscaled,
       CASE WHEN isfinite(scaled) THEN scaled END AS value
FROM (
    SELECT *, (value - mean_value) / nullif(scale_value, 0) AS scaled
    FROM lag_values
    JOIN lag_names USING (portfolio_id, lag_no)
    LEFT JOIN saved_scalers USING (portfolio_id, feature)
)
