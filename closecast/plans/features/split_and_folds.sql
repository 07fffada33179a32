-- The sample and fold of each model table row.
SELECT portfolio_id, trade_date, row_no, target,
       CASE WHEN row_no < m THEN 'train' ELSE 'test' END AS "sample",
       CASE WHEN row_no < m // 4 + least(m % 4, 1) THEN 1
            WHEN row_no < 2 * (m // 4) + least(m % 4, 2) THEN 2
            WHEN row_no < 3 * (m // 4) + least(m % 4, 3) THEN 3
            WHEN row_no < m THEN 4 END AS fold
FROM (SELECT *, (9 * count(*) OVER (PARTITION BY portfolio_id)) // 10 AS m FROM model_table)
