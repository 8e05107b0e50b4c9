-- uses: universe_matches
SELECT ticker, query_pos, result_pos, query, article_id, title, link, date, occurrences
FROM universe_matches WHERE result_pos < 50
