-- uses: requested_articles, response_objects
SELECT title, media, date, "desc", link, ticker, query, query_type, relevant_keywords, fetched_at
FROM requested_articles JOIN response_objects USING (response_id, query)
QUALIFY row_number()
    OVER (PARTITION BY ticker, link ORDER BY fetched_at, query_pos, response_id, result_pos) = 1
