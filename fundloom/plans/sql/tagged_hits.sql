-- uses: distinct_hits
WITH untagged AS (SELECT * FROM distinct_hits)
SELECT * FROM ($with_keyword_tags)
