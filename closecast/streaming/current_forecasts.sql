-- The unrounded forecast of each portfolio's last complete date.
SELECT portfolio_id, trade_date AS forecast_date, probability, predicted FROM score_history
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY portfolio_id)
