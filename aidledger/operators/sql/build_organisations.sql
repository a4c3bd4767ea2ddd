-- First category and first location of each organisation, with the location's ISO3.
SELECT o.org_id,
       o.categories[1].name AS org_type,
       o.locations[1].name AS org_country,
       o.locations[1].id AS org_location_id,
       c.iso3 AS org_iso3
FROM organisations o
LEFT JOIN countries c ON c.location_id = o.locations[1].id
