-- uses: scored_hits, build_daily_sentiment
WITH changes AS (
    SELECT ticker, day AS date,
           CASE WHEN min(fetched_at) >= TIMESTAMPTZ '2025-01-01 00:00:00Z' THEN 'inserted'
                WHEN max(fetched_at) >= TIMESTAMPTZ '2025-01-01 00:00:00Z' THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM scored_hits GROUP BY ticker, day
)
SELECT * FROM build_daily_sentiment JOIN changes USING (ticker, date)
