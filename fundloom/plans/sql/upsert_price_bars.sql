-- uses: clean_bars, winning_deliveries
SELECT *, NULL::BIGINT AS bar_id, 'unchanged' AS change
FROM clean_bars ANTI JOIN winning_deliveries USING (ticker, date)
UNION ALL
SELECT w.*,
       CASE WHEN b.ticker IS NULL THEN 'inserted'
            WHEN [w.open, w.high, w.low, w.close, w.adj_close, w.volume] IS DISTINCT FROM
                 [b.open, b.high, b.low, b.close, b.adj_close, b.volume] THEN 'updated'
            ELSE 'unchanged' END
FROM winning_deliveries AS w LEFT JOIN clean_bars AS b ON w.ticker = b.ticker AND w.date = b.date
