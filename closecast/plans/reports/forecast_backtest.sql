-- Two stakes compounded since each model's training day, and their worst falls from a peak.
SELECT * EXCLUDE (strategy_peak, hold_peak),
       min(strategy_value / greatest(strategy_peak, 1)) OVER so_far AS strategy_worst,
       min(hold_value / greatest(hold_peak, 1)) OVER so_far AS hold_worst
FROM (
    SELECT *, max(strategy_value) OVER so_far AS strategy_peak, max(hold_value) OVER so_far AS hold_peak
    FROM (
        SELECT portfolio_id, trade_date, predicted, close_price / previous_close AS growth,
               product(if(predicted = 1, growth, 1)) OVER so_far AS strategy_value,
               product(growth) OVER so_far AS hold_value
        FROM score_history
        JOIN direction_labels USING (portfolio_id, trade_date)
        JOIN saved_models USING (portfolio_id)
        WHERE trade_date >= trained_on AND close_price > 0 AND previous_close > 0
        WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY trade_date)
    )
    WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY trade_date)
)
WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY trade_date)
