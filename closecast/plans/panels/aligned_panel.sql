-- The five series of each portfolio, joined on their dates.
SELECT portfolio_id, trade_date,
       s0.open_price AS open_0, s0.high_price AS high_0, s0.low_price AS low_0,
       s0.close_price AS close_0, s0.volume AS volume_0,
       s1.open_price AS open_1, s1.high_price AS high_1, s1.low_price AS low_1,
       s1.close_price AS close_1, s1.volume AS volume_1,
       s2.open_price AS open_2, s2.high_price AS high_2, s2.low_price AS low_2,
       s2.close_price AS close_2, s2.volume AS volume_2,
       s3.open_price AS open_3, s3.high_price AS high_3, s3.low_price AS low_3,
       s3.close_price AS close_3, s3.volume AS volume_3,
       s4.open_price AS open_4, s4.high_price AS high_4, s4.low_price AS low_4,
       s4.close_price AS close_4, s4.volume AS volume_4
FROM (SELECT * FROM slot_bars WHERE slot = 0) s0
JOIN (SELECT * FROM slot_bars WHERE slot = 1) s1 USING (portfolio_id, trade_date)
JOIN (SELECT * FROM slot_bars WHERE slot = 2) s2 USING (portfolio_id, trade_date)
JOIN (SELECT * FROM slot_bars WHERE slot = 3) s3 USING (portfolio_id, trade_date)
JOIN (SELECT * FROM slot_bars WHERE slot = 4) s4 USING (portfolio_id, trade_date)
