WITH features AS (
    SELECT feature_id, CASE WHEN json_valid(feature) THEN feature::JSON END AS document FROM neighborhoods
),
shapes AS (
    SELECT feature_id, document ->> '$.properties.Name' AS name, document ->> '$.geometry.type' AS kind,
        CASE kind
            WHEN 'Polygon' THEN [try_cast(json_extract(document, '$.geometry.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(json_extract(document, '$.geometry.coordinates') AS DOUBLE[][][][])
        END AS polygons
    FROM features
),
rings AS (
    SELECT feature_id, name, kind, (generate_subscripts(polygons, 1) - 1)::INT AS polygon_index, unnest(polygons)[1] AS ring
    FROM shapes
),
vertices AS (
    SELECT feature_id, polygon_index, (generate_subscripts(ring, 1) - 1)::INT AS vertex_no,
        unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
    FROM rings
)
SELECT dense_rank() OVER (ORDER BY feature_id, polygon_index) - 1 AS polygon_no, vertex_no,
    CASE WHEN kind = 'MultiPolygon' THEN name || '_' || polygon_index ELSE name END AS polygon_name, lon, lat
FROM rings JOIN vertices USING (feature_id, polygon_index)
