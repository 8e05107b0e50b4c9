-- uses: clean_bars
WITH priced AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS last_priced,
           date AS next_priced
    FROM clean_bars WHERE adj_close IS NOT NULL
), sessions AS (SELECT DISTINCT next_priced AS date FROM priced)
SELECT priced.*, count(*) AS n_sessions, next_priced - last_priced AS calendar_days
FROM priced JOIN sessions ON date > last_priced AND date < next_priced
GROUP BY ALL
