WITH undated AS (
    SELECT *, description AS "desc" FROM news_archive WHERE lang = 'en'
), matches AS (
    SELECT DISTINCT ticker, category, lower(term) AS term, article_id, link, date, title, "desc"
    FROM keyword_lexicon JOIN ($with_publication_time)
        ON contains(lower(coalesce(title, '') || ' ' || coalesce("desc", '')), lower(term))
    WHERE ticker IS NOT NULL AND term <> '' AND date IS NOT NULL
), kept AS (
    SELECT * FROM matches
    QUALIFY rank() OVER (PARTITION BY ticker, category, link ORDER BY date, article_id) = 1
), unscored AS (
    SELECT DISTINCT * EXCLUDE (term) FROM kept
), top_terms AS (
    SELECT ticker, category, timezone('UTC', date)::DATE AS day, term AS top_term
    FROM kept GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY ticker, category, day ORDER BY count(*) DESC, term) = 1
)
SELECT ticker, category, day AS date,
       sum(finbert_positive) AS finbert_pos_sum, sum(finbert_negative) AS finbert_neg_sum,
       sum(finbert_neutral) AS finbert_neu_sum, sum(finbert_label)::BIGINT AS finbert_label_sum,
       count(nullif(title, '')) AS n_articles, top_term
FROM (SELECT *, timezone('UTC', date)::DATE AS day FROM ($with_word_scores))
JOIN top_terms USING (ticker, category, day)
GROUP BY ticker, category, day, top_term
