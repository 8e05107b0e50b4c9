-- uses: requested_articles
SELECT title, media, date, "desc", link, ticker, query, query_type, relevant_keywords
FROM requested_articles
QUALIFY row_number()
    OVER (PARTITION BY ticker, link ORDER BY query_pos, response_id, result_pos) = 1
