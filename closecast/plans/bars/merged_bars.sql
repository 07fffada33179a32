-- All current bars, compared with those that were current at the cutoff.
SELECT n.*,
       CASE WHEN o.symbol IS NULL THEN 'inserted'
            WHEN n.open_price IS DISTINCT FROM o.open_price
              OR n.high_price IS DISTINCT FROM o.high_price
              OR n.low_price IS DISTINCT FROM o.low_price
              OR n.close_price IS DISTINCT FROM o.close_price
              OR n.volume IS DISTINCT FROM o.volume THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_bars n
LEFT JOIN current_bars_before_cutoff o ON o.symbol = n.symbol AND o.trade_date = n.trade_date
