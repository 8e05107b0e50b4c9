-- uses: scored_hits, extract_keywords
WITH tags AS (
    SELECT scored_hits.*, date_trunc('month', day)::DATE AS month,
           unnest(relevant_keywords) AS keyword
    FROM scored_hits JOIN extract_keywords USING (hit_id) WHERE day IS NOT NULL
)
SELECT month, keyword, count(*) AS n_news, count(DISTINCT ticker) AS n_tickers,
       sum(finbert_label)::BIGINT AS label_sum, avg(net) AS net_sentiment,
       (rank() OVER (PARTITION BY month ORDER BY count(*) DESC))::INT AS month_rank
FROM tags GROUP BY month, keyword
