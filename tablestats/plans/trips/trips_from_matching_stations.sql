SELECT seq_id, strt_statn, end_statn, duration
FROM trips
WHERE EXISTS (FROM stations s WHERE s.id = strt_statn AND regexp_matches(s.station, 'Park|Pier|Market'))
    AND NOT EXISTS (FROM stations e WHERE e.id = end_statn AND e.status = 'Removed')
