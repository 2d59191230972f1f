WITH entries AS (
    SELECT film_id, title, entry.category_id AS category_id, min(entry.name) AS name
    FROM (SELECT film_id, title, unnest(categories) AS entry FROM films)
    WHERE entry.category_id IS NOT NULL
    GROUP BY ALL
),
placed AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY category_id) AS place FROM entries),
daily AS (
    SELECT rental_date::DATE AS rental_day, film_id, title, name AS category, count(*) AS rentals
    FROM rentals JOIN placed USING (film_id)
    WHERE place = 1 AND year(rental_date) = 2005 AND month(rental_date) BETWEEN 4 AND 6
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY rentals DESC, rental_day, film_id) AS position FROM daily
