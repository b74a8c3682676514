-- The placements that are a stretch of their link.
SELECT * FROM {{all_placements}} WHERE 0 <= low AND low <= high AND high <= 1
