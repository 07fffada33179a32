-- The 75 lags of each panel row.
SELECT portfolio_id, trade_date, list(value ORDER BY lag_no) AS lags FROM lag_values GROUP BY ALL
