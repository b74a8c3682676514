WITH sent AS (
    SELECT *, list_filter(
        [['inkluder', coalesce(inkluder, 'alle')], ['srid', srid], ['segmentering', segmentering],
         ['trafikantgruppe', trafikantgruppe], ['fylke', fylke], ['endret_etter', endret_etter]],
        lambda o: o[2] <> '') AS options
    FROM api_fetches)
SELECT fetch_id,
       concat(base_url, '/vegobjekter/', object_type, CASE WHEN len(options) > 0 THEN '?' END,
              array_to_string(
                  list_transform(options,
                      lambda o: o[1] || '=' || replace(url_encode(o[2]), '%20', '+')),
                  '&')) AS request_url,
       len(options)::INTEGER AS option_count
FROM sent
