SELECT seq_id, strt_statn, duration,
    row_number() OVER (ORDER BY strt_statn NULLS LAST, duration DESC NULLS LAST, seq_id) AS position,
    row_number() OVER (ORDER BY strt_statn NULLS FIRST, duration DESC NULLS FIRST, seq_id) AS missing_first_position
FROM trips
