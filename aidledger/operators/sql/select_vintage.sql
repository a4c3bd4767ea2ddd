-- The release in force on 2024-06-15: the newest release in or before the target month
-- (April for April-October, October for November-December, last October for January-March).
WITH p AS (
    SELECT DATE '2024-06-15' AS as_of
), t AS (
    SELECT CASE WHEN month(as_of) BETWEEN 4 AND 10 THEN make_date(year(as_of), 4, 1)
                WHEN month(as_of) >= 11 THEN make_date(year(as_of), 10, 1)
                ELSE make_date(year(as_of) - 1, 10, 1) END AS target
    FROM p
), r AS (
    SELECT release_date, count(*) AS rows FROM macro_releases GROUP BY release_date
)
SELECT release_date, rows FROM r
WHERE release_date = (SELECT max(release_date) FROM r, t WHERE date_trunc('month', release_date) <= t.target)
