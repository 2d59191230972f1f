WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trips) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies,
        CASE WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(cell, '%m/%d/%Y %H:%M:%S') END AS clock
    FROM cells
)
SELECT column_name, count(*) - count(cell) AS nulls, count(*) FILTER (regexp_full_match(cell, ' *')) AS blanks,
    CASE WHEN column_name IN ('start_date', 'end_date') THEN count(cell) - count(clock) END AS unparsed,
    count(DISTINCT cell) AS distinct_values, 1 - count(cell) / count(*) AS null_share,
    max(copies) / nullif(count(cell), 0) AS top_share,
    CASE WHEN distinct_values <= 1 THEN 'constant' WHEN top_share >= 0.95 THEN 'dominated'
        WHEN 100 * distinct_values >= 95 * count(cell) THEN 'id_like' ELSE 'ok' END AS flag
FROM counted
GROUP BY column_name
