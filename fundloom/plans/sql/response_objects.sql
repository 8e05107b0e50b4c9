SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '\A\s*\{') THEN body END AS object
FROM (SELECT DISTINCT * FROM news_responses)
