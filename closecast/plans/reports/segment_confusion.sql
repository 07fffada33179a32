-- Kinds of hits and misses per segment, beside always guessing the commoner training label.
SELECT portfolio_id, segment,
       count(*) FILTER (predicted = 1 AND target = 1) AS true_rises,
       count(*) FILTER (predicted = 1 AND target = 0) AS false_rises,
       count(*) FILTER (predicted = 0 AND target = 1) AS missed_rises,
       count(*) FILTER (predicted = 0 AND target = 0) AS true_non_rises,
       count(*) FILTER (predicted = target) / count(*) AS accuracy,
       count(*) FILTER (coalesce(guess, 0) = target) / count(*) AS baseline_accuracy
FROM segment_rows
JOIN score_history USING (portfolio_id, trade_date, target)
LEFT JOIN (
    SELECT portfolio_id, CAST(avg(target) > 0.5 AS INTEGER) AS guess
    FROM segment_rows WHERE inside AND segment = 'train' GROUP BY portfolio_id
) USING (portfolio_id)
WHERE inside
GROUP BY portfolio_id, segment
