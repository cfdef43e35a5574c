SELECT country, lower(trim(description, ' ')) AS sky, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS country_rows
FROM measured JOIN cities USING (city_id) WHERE sky <> '' GROUP BY country, sky
QUALIFY 100 * estimated_rows >= country_rows
