WITH entries AS (
    SELECT film_id, title, entry.category_id AS category_id, min(entry.name) AS name
    FROM (SELECT film_id, title, unnest(categories) AS entry FROM films)
    WHERE entry.category_id IS NOT NULL
    GROUP BY ALL
),
placed AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY category_id) AS place FROM entries)
SELECT film_id, title, min(category_id) AS category_id, min(name) FILTER (place = 1) AS category,
    count(*)::INT AS category_count,
    coalesce(string_agg(name, '|' ORDER BY place) FILTER (place > 1), '') AS other_categories
FROM placed
GROUP BY film_id, title
