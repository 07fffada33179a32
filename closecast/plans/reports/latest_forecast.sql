-- The published probability of each portfolio's last complete date.
SELECT portfolio_id, trade_date AS forecast_date, shown AS probability,
       'La probabilidad de crecimiento al ' || trade_date || ' es: ' || shown AS message
FROM (SELECT *, round_even(probability * 1000, 0) / 1000 AS shown FROM score_history)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY portfolio_id)
