-- Selects from "requests", and ranks each one's matches from 0.
WITH undated AS (
    SELECT *, lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS text
    FROM news_archive WHERE lang = 'en'
), matches AS (
    SELECT *, len(string_split(text, lower(query))) - 1 AS occurrences
    FROM requests JOIN ($with_publication_time) ON contains(text, lower(query))
    WHERE query <> '' AND timezone('UTC', date)::DATE BETWEEN from_date AND to_date
)
SELECT *, (row_number() OVER (
    PARTITION BY ticker, query_pos ORDER BY occurrences DESC, date DESC, link NULLS LAST, article_id
) - 1)::INT AS result_pos
FROM matches
