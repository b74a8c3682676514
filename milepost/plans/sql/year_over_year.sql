WITH grid AS (
    SELECT DISTINCT kommune, unnest(range(2022, 2027))::INTEGER AS year FROM speed_limits
    WHERE kommune IS NOT NULL)
SELECT kommune, year, count(DISTINCT id) AS incident_count,
       lag(incident_count) OVER in_order AS previous_count,
       (incident_count - previous_count) / nullif(previous_count, 0) AS growth,
       (sum(incident_count) OVER in_order)::BIGINT AS running_count
FROM grid LEFT JOIN {{pairs}} USING (kommune, year)
GROUP BY kommune, year
WINDOW in_order AS (PARTITION BY kommune ORDER BY year)
