-- uses: accepted_funds
SELECT ticker, coalesce(query_pos, 0) AS query_pos, coalesce(query, ticker || ' ETF') AS query,
       coalesce(query_type, 'etf') AS query_type,
       first_day AS from_date, coalesce(last_day, DATE '2025-03-31') AS to_date
FROM accepted_funds LEFT JOIN search_phrases USING (ticker)
