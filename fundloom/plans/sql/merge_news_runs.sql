-- uses: distinct_hits
WITH hits AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, query_pos, result_pos, hit_id) AS place
    FROM distinct_hits
)
SELECT ticker, link, first(hit_id ORDER BY place) AS first_hit_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       first(title ORDER BY place) AS first_title, last(title ORDER BY place) AS last_title,
       count(*) AS n_hits, count(DISTINCT fetched_at) AS n_runs
FROM hits GROUP BY ticker, link
