SELECT year, fartsgrense, count(*) AS pair_count,
       count(*) FILTER (lower(trim(vegvedlikehold, ' ')) = 'ja') AS yes_count,
       count(*) FILTER (lower(trim(vegvedlikehold, ' ')) = 'nei') AS no_count,
       pair_count - yes_count - no_count AS other_count,
       yes_count / nullif(yes_count + no_count, 0) AS yes_share
FROM {{pairs}}
WHERE fartsgrense IS NOT NULL
GROUP BY year, fartsgrense
