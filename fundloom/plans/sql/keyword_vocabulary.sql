SELECT lower(term) AS keyword, list_sort(list(DISTINCT category)) AS categories,
       count(*) AS n_entries, count(DISTINCT ticker) AS n_tickers
FROM keyword_lexicon WHERE term <> '' GROUP BY keyword
