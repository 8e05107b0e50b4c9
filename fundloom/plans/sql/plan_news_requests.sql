-- uses: search_requests, response_audit
WITH answers AS (
    SELECT DISTINCT response_id, news_responses.query, fetched_at,
           outcome IN ('ok', 'empty') AS good
    FROM news_responses JOIN response_audit USING (response_id)
    WHERE timezone('UTC', fetched_at)::DATE <= DATE '2025-03-31'
), successes AS (
    SELECT query, max(fetched_at) AS last_success FROM answers WHERE good GROUP BY query
), needs AS (
    SELECT *, greatest(from_date, timezone('UTC', last_success)::DATE) AS first_needed
    FROM search_requests LEFT JOIN successes USING (query)
)
SELECT query, row_number() OVER (ORDER BY last_success NULLS FIRST, query) AS priority,
       min(first_needed) AS from_date, max(to_date) AS to_date,
       count(DISTINCT ticker) AS n_tickers, last_success,
       (SELECT count(*) FROM answers WHERE answers.query = needs.query AND NOT good
        AND (last_success IS NULL OR fetched_at > last_success)) AS n_failures
FROM needs WHERE first_needed <= to_date GROUP BY query, last_success
