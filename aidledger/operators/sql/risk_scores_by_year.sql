-- Per calendar year, the newest general risk workflow (ties to the smaller id) and its
-- scores of the 'INFORM' indicator.
WITH w AS (
    SELECT DISTINCT workflow_id, workflow_date, year(workflow_date) AS year
    FROM risk_scores
    WHERE contains(workflow_name, 'INFORM Risk') OR contains(workflow_name, 'INFORM GRI')
), chosen AS (
    SELECT year, workflow_id FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY workflow_date DESC, workflow_id) AS rn FROM w)
    WHERE rn = 1
)
SELECT DISTINCT c.year, r.workflow_id, r.iso3, r.indicator_id, r.score
FROM risk_scores r
JOIN chosen c ON c.workflow_id = r.workflow_id
WHERE r.indicator_id = 'INFORM'
