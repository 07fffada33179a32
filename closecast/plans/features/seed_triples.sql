-- The three lag numbers of each seed that a manifest mentions. This follows the published
-- MT19937 algorithm (Matsumoto and Nishimura, 1998) with the key array [seed].
WITH RECURSIVE fixed(i, word) AS (
    SELECT 0, CAST(19650218 AS BIGINT)
    UNION ALL
    SELECT i + 1, (1812433253 * xor(word, word >> 30) + i + 1) & 4294967295 FROM fixed WHERE i < 623
), seeds AS (
    SELECT DISTINCT CAST(split_part(feature, '_', 3) AS INTEGER) AS seed FROM saved_manifests
    WHERE regexp_full_match(feature, 'feature_[123]_[0-9]{1,5}')
), keyed(seed, i, word) AS (
    SELECT seed, 0, CAST(19650218 AS BIGINT) FROM seeds
    UNION ALL
    SELECT seed, f.i, (xor(f.word, 1664525 * xor(k.word, k.word >> 30)) + seed) & 4294967295
    FROM keyed k JOIN fixed f ON f.i = k.i + 1
), mixed(seed, i, keyed_word, word) AS (
    SELECT seed, 1, a.word, (xor(a.word, 1664525 * xor(z.word, z.word >> 30)) + seed) & 4294967295
    FROM keyed a JOIN keyed z USING (seed) WHERE a.i = 1 AND z.i = 623
    UNION ALL
    SELECT seed, f.i,
           (xor(f.word, 1664525 * xor(keyed_word, keyed_word >> 30)) + seed) & 4294967295 AS own,
           (xor(own, 1566083941 * xor(m.word, m.word >> 30)) - f.i) & 4294967295
    FROM mixed m JOIN fixed f ON f.i = m.i + 1
), state AS (
    SELECT seed, i, word FROM mixed WHERE i BETWEEN 2 AND 20 OR i BETWEEN 397 AND 416
    UNION ALL
    SELECT seed, 1, (xor(a.word, 1566083941 * xor(z.word, z.word >> 30)) - 1) & 4294967295
    FROM mixed a JOIN mixed z USING (seed) WHERE a.i = 1 AND z.i = 623
    UNION ALL
    SELECT seed, 0, 2147483648 FROM seeds
), tempered AS (
    SELECT a.seed, a.i, (a.word & 2147483648) | (b.word & 2147483647) AS paired,
           xor(xor(c.word, paired >> 1), (paired & 1) * 2567483615) AS y0,
           xor(y0, y0 >> 11) AS y1, xor(y1, (y1 << 7) & 2636928640) AS y2,
           xor(y2, (y2 << 15) & 4022730752) AS y3, xor(y3, y3 >> 18) AS bits
    FROM state a
    JOIN state b ON b.seed = a.seed AND b.i = a.i + 1
    JOIN state c ON c.seed = a.seed AND c.i = a.i + 397
), drawn AS (
    SELECT h.seed, min(h.i) AS first_draw,
           CAST((75 * (((h.bits >> 5) << 26) + (l.bits >> 6))) >> 53 AS INTEGER) AS lag_no
    FROM tempered h JOIN tempered l ON l.seed = h.seed AND l.i = h.i + 1
    WHERE h.i & 1 = 0
    GROUP BY ALL
)
SELECT seed, list(lag_no ORDER BY first_draw)[1:3] AS lags
FROM drawn WHERE seed < 50000 GROUP BY seed
