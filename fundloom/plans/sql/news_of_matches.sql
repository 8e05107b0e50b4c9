-- Selects from "ranked", a table of archive matches.
WITH untagged AS (
    SELECT *, description AS "desc" FROM ranked WHERE result_pos < 50
    QUALIFY row_number() OVER (PARTITION BY ticker, link ORDER BY query_pos, result_pos) = 1
)
SELECT title,
       CASE WHEN json_valid(source) AND regexp_matches(source, '\A\s*\{')
            THEN source ->> 'name' ELSE source END AS media,
       date, "desc", link, ticker, query, query_type, relevant_keywords
FROM ($with_keyword_tags)
