-- The name of a road category.
CASE vegkategori WHEN 'E' THEN 'Europaveg' WHEN 'F' THEN 'Fylkesveg' WHEN 'K' THEN 'Kommunal veg'
                 WHEN 'P' THEN 'Privat veg' WHEN 'R' THEN 'Riksveg' WHEN 'S' THEN 'Skogsveg'
                 ELSE vegkategori END
