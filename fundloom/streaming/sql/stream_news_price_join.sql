-- uses: clean_feed, distinct_hits
WITH movers AS (
    SELECT DISTINCT bar_id, ticker, date, close / open - 1 AS move
    FROM clean_feed WHERE open > 0 AND close > 0 AND abs(move) >= 0.03::DOUBLE
)
SELECT bar_id, hit_id, ticker, movers.date, move, hit.date AS published, title
FROM movers JOIN distinct_hits AS hit USING (ticker)
WHERE movers.date - timezone('UTC', hit.date)::DATE IN (0, 1)
