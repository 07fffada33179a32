-- The forecast for the row that would follow each panel's last one.
WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, series ORDER BY trade_date DESC) AS k
    FROM measure_values QUALIFY k <= 3
), coming AS (
    SELECT portfolio_id, max(trade_date) AS last_date,
           list(CASE WHEN isfinite(scaled) THEN scaled END ORDER BY lag_no) AS z
    FROM (
        SELECT *, (value - mean_value) / nullif(scale_value, 0) AS scaled
        FROM (SELECT *, 3 * series + k - 1 AS lag_no FROM recent)
        JOIN lag_names USING (portfolio_id, lag_no)
        LEFT JOIN saved_scalers USING (portfolio_id, feature)
    )
    GROUP BY portfolio_id HAVING count(*) = 75
), terms AS (
    SELECT portfolio_id, coefficient, z[lags[1] + 1] AS a, z[lags[2] + 1] AS b, z[lags[3] + 1] AS c,
           CASE formula WHEN 1 THEN (c - b) / nullif(a - b, 0)
                        WHEN 2 THEN (a - b) * c
                        WHEN 3 THEN (a - c) / nullif(b - c, 0)
                        ELSE a END AS result
    FROM model_inputs
    JOIN manifest_entries USING (portfolio_id, ordinal)
    JOIN coming USING (portfolio_id)
), margins AS (
    SELECT portfolio_id, last_date,
           CASE WHEN count(coefficient) = count(*) FILTER (isfinite(result))
                THEN intercept + coalesce(sum(coefficient * result), 0) END AS margin
    FROM coming JOIN usable_models USING (portfolio_id) LEFT JOIN terms USING (portfolio_id)
    GROUP BY portfolio_id, last_date, intercept
)
SELECT *,
       CASE WHEN margin < ln(1e-300) THEN 0 ELSE 1 / (1 + exp(-margin)) END AS probability,
       CAST(margin > 0 AS BIGINT) AS predicted
FROM margins
