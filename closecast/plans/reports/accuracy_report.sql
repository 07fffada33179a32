-- The published accuracy of each segment.
SELECT portfolio_id,
       max(shown) FILTER (segment = 'train') AS train_accuracy,
       max(shown) FILTER (segment = 'test') AS test_accuracy,
       max(shown) FILTER (segment = 'test_to_date') AS test_to_date_accuracy
FROM (SELECT *, round_even(accuracy * 100, 0) / 100 AS shown FROM segment_confusion)
GROUP BY portfolio_id
