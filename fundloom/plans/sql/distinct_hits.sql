WITH undated AS (SELECT DISTINCT *, description AS "desc" FROM news_hits)
SELECT * FROM ($with_publication_time)
