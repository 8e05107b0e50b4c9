-- uses: dedupe_articles
WITH unscored AS (
    SELECT *, description AS "desc", timezone('UTC', date)::DATE AS day FROM dedupe_articles
)
SELECT * FROM ($with_word_scores)
