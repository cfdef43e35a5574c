WITH top AS (
    SELECT location_id, name AS place_name, country AS place_country, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY location_id) AS all_votes, count(*) OVER (PARTITION BY location_id) AS options
    FROM observed WHERE name IS NOT NULL GROUP BY location_id, name, country
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, max(doc_id) DESC) = 1
)
SELECT location_id, coalesce(all_votes, 0)::BIGINT AS answers, coalesce(options, 0) AS places, place_name,
    place_country,
    coalesce(votes, 0) AS place_answers,
    CASE WHEN place_name IS NULL THEN 'unresolved' WHEN name = place_name THEN 'same'
        WHEN lower(trim(name, ' ')) = lower(trim(place_name, ' ')) THEN 'loose' ELSE 'different' END AS name_match
FROM locations LEFT JOIN top USING (location_id)
