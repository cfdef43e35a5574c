-- The input tables have unique ids and no null in a required column.
SELECT table_name, rule_name, count(*) AS violations FROM findings GROUP BY ALL
