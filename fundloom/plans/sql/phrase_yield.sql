-- uses: distinct_hits, dedupe_articles
WITH hits AS (
    SELECT *, count(DISTINCT query) OVER (PARTITION BY ticker, link) AS n_finders,
           hit_id IN (SELECT hit_id FROM dedupe_articles) AS kept
    FROM distinct_hits
)
SELECT ticker, query, count(*) AS n_hits, count(DISTINCT fetched_at) AS n_runs,
       count(DISTINCT link) AS n_links, count(DISTINCT link) FILTER (n_finders = 1) AS n_exclusive,
       count(*) FILTER (kept) AS n_kept
FROM hits GROUP BY ticker, query
