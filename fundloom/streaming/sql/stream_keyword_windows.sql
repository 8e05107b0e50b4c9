-- uses: tagged_hits
WITH tags AS (
    SELECT ticker, floor(epoch(fetched_at) / 21600) AS slot, unnest(relevant_keywords) AS keyword
    FROM tagged_hits
), placed AS (SELECT *, to_timestamp((slot - unnest(range(4))) * 21600) AS window_start FROM tags)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, keyword,
       count(*) AS n_hits, count(DISTINCT ticker) AS n_tickers
FROM placed GROUP BY window_start, keyword
