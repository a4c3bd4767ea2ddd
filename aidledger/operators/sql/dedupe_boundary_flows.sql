-- Outgoing rows dropped; rows off a shared boundary all kept; one row per id on a
-- shared boundary: first incoming, else first internal, by (query_year, row_ordinal).
WITH kept AS (
    SELECT * FROM flow_records WHERE boundary IS DISTINCT FROM 'outgoing'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY CASE WHEN boundary = 'incoming' THEN 0 ELSE 1 END, query_year, row_ordinal) AS rn
    FROM kept
    WHERE on_boundary = 'shared' AND boundary IN ('incoming', 'internal')
)
SELECT row_ordinal, id, query_year, boundary, on_boundary, status, amount_usd
FROM kept WHERE on_boundary IS DISTINCT FROM 'shared'
UNION ALL
SELECT row_ordinal, id, query_year, boundary, on_boundary, status, amount_usd
FROM ranked WHERE rn = 1
