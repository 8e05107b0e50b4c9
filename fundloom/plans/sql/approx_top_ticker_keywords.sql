-- uses: extract_keywords
SELECT ticker, keyword, count(*) AS n_tags, (sum(count(*)) OVER ())::BIGINT AS total_tags
FROM (SELECT ticker, unnest(relevant_keywords) AS keyword FROM extract_keywords)
GROUP BY ticker, keyword
QUALIFY n_tags * 1000 >= total_tags
