-- uses: distinct_hits
SELECT hit_id, ticker, link, query, query_type, title, description, media, date, fetched_at
FROM distinct_hits
QUALIFY row_number()
    OVER (PARTITION BY ticker, link ORDER BY fetched_at, query_pos, result_pos, hit_id) = 1
