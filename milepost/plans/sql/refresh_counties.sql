WITH asked AS (
    SELECT fetch_id, try_cast({{to_integer: f.fylke}} AS INTEGER) AS fylke
    FROM api_fetches AS f WHERE object_type = 105 AND coalesce(endret_etter, '') = ''
), runs AS (
    SELECT fylke, bool_and(is_complete) AS succeeded FROM asked JOIN {{steps}} USING (fetch_id)
    GROUP BY fylke
), fresh AS (
    SELECT fylke, count(*) AS fresh FROM asked JOIN {{fetched}} USING (fetch_id, fylke)
    GROUP BY fylke
), stored AS (SELECT fylke, count(*) AS stored FROM speed_limits GROUP BY fylke)
SELECT fylke,
       CASE WHEN succeeded IS NULL THEN 'not_fetched' WHEN NOT succeeded THEN 'failed'
            WHEN fresh IS NULL THEN 'empty' ELSE 'replaced' END AS outcome,
       coalesce(stored, 0) AS rows_before,
       CASE outcome WHEN 'replaced' THEN fresh ELSE rows_before END AS rows_after
FROM runs FULL JOIN stored USING (fylke) LEFT JOIN fresh USING (fylke)
WHERE fylke IS NOT NULL
