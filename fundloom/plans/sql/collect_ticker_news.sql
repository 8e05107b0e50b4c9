WITH requests AS (
    SELECT ticker, coalesce(query_pos, 0) AS query_pos, coalesce(query, ticker || ' ETF') AS query,
           coalesce(query_type, 'etf') AS query_type,
           DATE '2024-06-01' AS from_date, DATE '2025-03-31' AS to_date
    FROM (SELECT 'ZORVA' AS ticker) LEFT JOIN search_phrases USING (ticker)
), ranked AS ($archive_matches)
SELECT * FROM ($news_of_matches)
