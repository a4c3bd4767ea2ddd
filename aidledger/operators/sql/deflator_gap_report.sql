-- @include deflator_steps.inc
-- Per country code with a missing deflator: observed span and missing rows before, after and between.
SELECT u.iso, e.fy AS first_year, e.ly AS last_year,
       count(*) FILTER (WHERE u.gdp_defl IS NULL AND (e.fy IS NULL OR u.year < e.fy)) AS leading,
       count(*) FILTER (WHERE u.gdp_defl IS NULL AND u.year > e.ly) AS trailing,
       count(*) FILTER (WHERE u.gdp_defl IS NULL AND u.year > e.fy AND u.year < e.ly) AS interior
FROM unextrapolated u JOIN panel_ends e USING (iso)
GROUP BY u.iso, e.fy, e.ly
HAVING count(*) FILTER (WHERE u.gdp_defl IS NULL) > 0
