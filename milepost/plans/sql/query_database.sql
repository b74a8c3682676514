SELECT fylke, count(*) AS row_count, max(fartsgrense) AS highest_limit FROM speed_limits
GROUP BY fylke
