-- The 75 scaled lags of each panel row, for portfolios with any saved scaler.
SELECT portfolio_id, trade_date, list(value ORDER BY lag_no) AS scaled_lags
FROM scaled_values SEMI JOIN saved_scalers USING (portfolio_id)
GROUP BY ALL
