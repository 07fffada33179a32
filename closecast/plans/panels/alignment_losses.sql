-- The dates on which only some of a portfolio's symbols have a bar.
SELECT portfolio_id, trade_date,
       list(symbol ORDER BY slot) AS missing_symbols, bool_and(slot <> 1) AS target_traded
FROM (SELECT DISTINCT portfolio_id, trade_date FROM slot_bars)
JOIN portfolio_slots USING (portfolio_id)
ANTI JOIN slot_bars USING (portfolio_id, trade_date, slot)
GROUP BY portfolio_id, trade_date
