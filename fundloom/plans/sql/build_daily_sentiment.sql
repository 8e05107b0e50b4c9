-- uses: scored_hits
WITH scored AS (SELECT * FROM scored_hits)
SELECT * FROM ($totals_per_day)
