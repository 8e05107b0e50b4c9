-- uses: collect_universe_news
WITH unscored AS (SELECT * FROM collect_universe_news),
     scored AS ($with_word_scores)
SELECT * FROM ($totals_per_day)
