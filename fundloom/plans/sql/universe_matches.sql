-- uses: search_requests
WITH requests AS (SELECT * FROM search_requests)
SELECT * FROM ($archive_matches)
