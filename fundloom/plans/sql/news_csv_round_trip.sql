-- uses: tagged_hits
SELECT hit_id, nullif(title, '') AS title, nullif(media, '') AS media, date,
       nullif("desc", '') AS "desc", nullif(link, '') AS link, nullif(ticker, '') AS ticker,
       nullif(query, '') AS query, nullif(query_type, '') AS query_type, relevant_keywords
FROM tagged_hits
