-- uses: scored_hits
SELECT DISTINCT ON (ticker, day)
       ticker, day AS date, count(*) OVER week AS n_7d, count(*) OVER month AS n_30d,
       avg(net) OVER week AS net_7d, avg(net) OVER month AS net_30d,
       avg((finbert_label = -1)::INT) OVER month AS negative_share_30d
FROM scored_hits WHERE day IS NOT NULL
WINDOW week AS (PARTITION BY ticker ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY ticker ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)
