-- Selects from "undated", and adds the instant that its "published_at" spells as "date".
WITH parts AS (
    SELECT *, regexp_extract(
        published_at,
        '\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z',
        ['day', 'clock', 'seconds', 'zone']
    ) AS part
    FROM undated
)
SELECT * EXCLUDE (part), try_cast(
    part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
    || coalesce(nullif(part.seconds, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z')
    AS TIMESTAMPTZ
) AS date
FROM parts
