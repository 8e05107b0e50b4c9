-- uses: distinct_hits
WITH gaps AS (
    SELECT *, date > lag(date) OVER (PARTITION BY ticker ORDER BY date) + INTERVAL 6 HOURS AS starts
    FROM distinct_hits WHERE date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY date) AS burst FROM gaps
)
SELECT ticker, min(date) AS first_at, max(date) AS last_at,
       count(*) AS n_hits, count(DISTINCT link) AS n_links
FROM numbered GROUP BY ticker, burst
