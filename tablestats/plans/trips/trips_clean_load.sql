WITH clocks AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS start_clock,
        CASE WHEN regexp_full_match(end_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(end_date, '%m/%d/%Y %H:%M:%S') END AS end_clock
    FROM trips WHERE (duration IS NULL OR duration >= 0)
)
SELECT seq_id, duration, to_timestamp(epoch(start_clock) + 5 * 3600) AS start_at, strt_statn,
    to_timestamp(epoch(end_clock) + 5 * 3600) AS end_at, end_statn, subsc_type, zip_code,
    2014 - birth_date::BIGINT AS age, gender
FROM clocks
