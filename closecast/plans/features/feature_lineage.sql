-- Manifest entries, with the names of the inputs of the derived ones.
SELECT portfolio_id, ordinal, feature, kind, formula, seed,
       CASE WHEN kind = 'derived' THEN names[lags[1] + 1] END AS input_a,
       names[lags[2] + 1] AS input_b, names[lags[3] + 1] AS input_c
FROM manifest_entries
JOIN (SELECT portfolio_id, list(feature ORDER BY lag_no) AS names FROM lag_names GROUP BY ALL)
    USING (portfolio_id)
