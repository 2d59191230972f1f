SELECT seq_id, CASE WHEN regexp_full_match(zip_code, '''?[0-9]{5}') THEN right(zip_code, 5) END AS zip5,
    zip5::INT AS zip_number, lower(nullif(regexp_extract(bike_nr, '[A-Za-z]+'), '')) AS bike_series,
    try_cast(regexp_extract(bike_nr, '[0-9]+') AS BIGINT) AS bike_number,
    CASE WHEN bike_nr IS NOT NULL
        THEN coalesce(lower(array_to_string(regexp_extract_all(bike_nr, '[A-Za-z]+|[0-9]+'), '_')), '') END AS bike_key
FROM trips
