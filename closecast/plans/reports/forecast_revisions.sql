-- How the scores differ from what they were at the cutoff.
SELECT portfolio_id, count(o.margin) AS old_rows,
       count(*) FILTER (n.margin IS NULL) AS withdrawn_rows,
       count(*) FILTER (o.margin IS NULL) AS added_rows,
       count(*) FILTER (abs(n.probability - o.probability) > 1e-9) AS revised_rows,
       count(*) FILTER (n.predicted <> o.predicted) AS flipped_rows,
       CASE WHEN revised_rows > 0 THEN max(abs(n.probability - o.probability))
            ELSE 0 END AS max_change
FROM score_history n FULL JOIN score_history_before_cutoff o USING (portfolio_id, trade_date)
GROUP BY portfolio_id HAVING old_rows > 0
