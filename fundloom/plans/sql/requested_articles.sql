-- uses: flatten_responses, search_requests
WITH untagged AS (SELECT * FROM flatten_responses JOIN search_requests USING (query))
SELECT * FROM ($with_keyword_tags)
