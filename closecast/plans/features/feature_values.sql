-- One row per panel row and manifest entry. The label's entry has no value.
SELECT portfolio_id, trade_date, ordinal, feature, kind, formula,
       CASE WHEN isfinite(result) THEN result END AS value
FROM (
    SELECT *, z[lags[1] + 1] AS a, z[lags[2] + 1] AS b, z[lags[3] + 1] AS c,
           CASE formula WHEN 1 THEN (c - b) / nullif(a - b, 0)
                        WHEN 2 THEN (a - b) * c
                        WHEN 3 THEN (a - c) / nullif(b - c, 0)
                        ELSE a END AS result
    FROM manifest_entries
    JOIN (
        SELECT portfolio_id, trade_date, list(value ORDER BY lag_no) AS z
        FROM scaled_values GROUP BY ALL
    ) USING (portfolio_id)
)
