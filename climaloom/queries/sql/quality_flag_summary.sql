SELECT *, 100 * n_observations / sum(n_observations) OVER (PARTITION BY decade, element, sflag) AS percentage
FROM (SELECT decade, element, sflag, qflag, count(*) AS n_observations FROM observations GROUP BY ALL)
