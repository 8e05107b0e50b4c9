-- uses: universe_matches
SELECT ticker, query_pos, article_id, date, occurrences FROM universe_matches
