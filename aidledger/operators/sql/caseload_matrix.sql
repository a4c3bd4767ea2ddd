-- @include caseload_steps.inc
-- One row per cell of each disaggregated caseload attachment (header row dropped).
SELECT plan_id, sector_id, sector, location_id, location_name, category_id, category_name, metric_name,
       metric_id, value
FROM matrix
