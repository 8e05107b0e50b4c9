WITH files AS (
    SELECT file_id,
           [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM price_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ',') AS cells
    FROM files
)
SELECT *,
       CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
            THEN try_cast(cells[1] AS DATE) END AS date,
       line_no > 3 OR line_no = 3 AND (date IS NOT NULL OR list_max(cells[2:]) > '') AS is_data
FROM lines
