-- uses: universe_matches
WITH ranked AS (SELECT * FROM universe_matches)
SELECT * FROM ($news_of_matches)
