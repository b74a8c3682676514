SELECT fylke, year,
       count(*) FILTER (label = 'Europaveg') AS europaveg,
       count(*) FILTER (label = 'Fylkesveg') AS fylkesveg,
       count(*) FILTER (label = 'Kommunal veg') AS kommunal_veg,
       count(*) FILTER (label = 'Privat veg') AS privat_veg,
       count(*) FILTER (label = 'Riksveg') AS riksveg,
       count(*) FILTER (label = 'Skogsveg') AS skogsveg,
       count(*) - europaveg - fylkesveg - kommunal_veg - privat_veg - riksveg - skogsveg
           AS other_category
FROM {{pairs}}
WHERE label IS NOT NULL AND fylke IS NOT NULL
GROUP BY fylke, year
