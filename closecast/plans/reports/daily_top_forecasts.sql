-- The ten highest margins of each date.
SELECT trade_date,
       CAST(row_number() OVER (
           PARTITION BY trade_date ORDER BY margin DESC, portfolio_id
       ) AS INTEGER) AS pick_rank,
       portfolio_id, target_symbol, probability, target
FROM score_history JOIN portfolios USING (portfolio_id)
QUALIFY pick_rank <= 10
