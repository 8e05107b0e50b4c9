-- uses: price_file_lines, price_file_cells
WITH by_line AS (
    SELECT file_id,
           count(*) AS n_all_lines,
           count(*) FILTER (is_data) AS n_data_lines,
           bool_or(line_no = 2 AND date IS NOT NULL) AS dated_header,
           min(len(cells)) < max(len(cells)) AS ragged,
           bool_or(is_data AND date IS NULL) AS bad_date
    FROM price_file_lines GROUP BY file_id
), by_cell AS (
    SELECT file_id,
           count(DISTINCT ticker) AS n_header_tickers,
           count(*) FILTER (line_no = 1) > count(DISTINCT (field, ticker)) AS repeated_column,
           count(DISTINCT field) FILTER (field IN ('open', 'high', 'low', 'close', 'volume'))
               AS n_required,
           bool_or(NOT regexp_full_match(cell, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               FILTER (is_data) AS bad_number
    FROM price_file_cells GROUP BY file_id
)
SELECT file_id,
       CASE WHEN coalesce(n_all_lines, 0) < 2 THEN 'empty'
            WHEN dated_header OR repeated_column THEN 'bad_header'
            WHEN ragged THEN 'ragged'
            WHEN coalesce(n_required, 0) < 5 THEN 'missing_field'
            WHEN bad_date THEN 'bad_date'
            WHEN bad_number THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN n_header_tickers END AS n_tickers,
       CASE WHEN status = 'ok' THEN n_data_lines END AS n_lines
FROM price_files LEFT JOIN by_line USING (file_id) LEFT JOIN by_cell USING (file_id)
