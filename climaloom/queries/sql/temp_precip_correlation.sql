-- For whole degrees of freedom, the t probability is a finite series (Abramowitz and Stegun, 26.7.3 and 26.7.4).
WITH sample AS (
    SELECT count(*) AS n,
        CASE WHEN min(avg_tmax) < max(avg_tmax) AND min(total_precip) < max(total_precip)
            THEN least(1, greatest(-1, corr(avg_tmax, total_precip))) END AS r
    FROM station_months
), tested AS (
    SELECT n, r, CASE WHEN n < 3 THEN NULL WHEN abs(r) = 1 THEN 0 ELSE
        1 - n % 2 * 2 / pi() * asin(abs(r)) - abs(r) / sqrt(pi()) * coalesce(list_sum(
            [exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1) + k / 2 * ln(1 - r * r)) FOR k IN range(n % 2, n - 3, 2)]
        ), 0) END AS p
    FROM sample
)
SELECT 'global' AS analysis, r AS correlation, CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value, n AS n_samples,
    CASE WHEN r IS NULL THEN 'Undefined' WHEN abs(r) < 0.1 THEN 'Negligible' WHEN abs(r) < 0.3 THEN 'Weak'
        WHEN abs(r) < 0.5 THEN 'Moderate' ELSE 'Strong' END
    || CASE WHEN r < 0 THEN ' negative' WHEN r > 0 THEN ' positive' ELSE '' END || ' correlation' AS interpretation
FROM tested
