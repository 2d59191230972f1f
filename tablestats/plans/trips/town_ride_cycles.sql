WITH rides AS (
    SELECT municipal AS town,
        CASE WHEN regexp_full_match(start_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS clock
    FROM trips JOIN stations ON strt_statn = id WHERE (duration IS NULL OR duration >= 0) AND municipal IS NOT NULL
),
counts AS (
    SELECT town, 'day' AS cycle, date_trunc('hour', clock) AS slot, count(*) AS found FROM rides GROUP BY ALL
    UNION ALL
    SELECT town, 'week', clock::DATE::TIMESTAMP, count(*) FROM rides GROUP BY ALL
),
grid AS (
    SELECT town, cycle, unnest(generate_series(min(slot), max(slot), to_hours(IF(cycle = 'day', 1, 24)))) AS slot
    FROM counts GROUP BY town, cycle
),
series AS (
    SELECT town, cycle, slot, coalesce(found, 0) AS observed, IF(cycle = 'day', hour(slot), isodow(slot)) AS phase
    FROM grid LEFT JOIN counts USING (town, cycle, slot)
),
trends AS (
    SELECT *, CASE
        WHEN cycle = 'week' AND count(*) OVER seven = 7 THEN avg(observed) OVER seven
        WHEN cycle = 'day'
            THEN (sum(observed) OVER wide - (lag(observed, 12) OVER own + lead(observed, 12) OVER own) / 2) / 24
    END AS trend
    FROM series
    WINDOW own AS (PARTITION BY town, cycle ORDER BY slot),
        seven AS (PARTITION BY town, cycle ORDER BY slot ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
        wide AS (PARTITION BY town, cycle ORDER BY slot ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
),
effects AS (SELECT town, cycle, phase, avg(observed - trend) AS effect FROM trends GROUP BY ALL),
seasons AS (
    SELECT town, cycle, phase,
        IF(count(effect) OVER own = IF(cycle = 'day', 24, 7), effect - avg(effect) OVER own, NULL) AS seasonal
    FROM effects WINDOW own AS (PARTITION BY town, cycle)
)
SELECT town, cycle, slot::DATE AS slot_date, hour(slot)::INT AS slot_hour, observed, trend, seasonal,
    observed - trend - seasonal AS remainder
FROM trends JOIN seasons USING (town, cycle, phase)
