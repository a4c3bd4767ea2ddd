-- Failing flow records by listing year and finding.
WITH checked AS (
    SELECT f.*, [trim(p, ' ') FOR p IN string_split(coalesce(source_org_id, ''), ';')] AS sources,
           [trim(p, ' ') FOR p IN string_split(coalesce(dest_usage_year, ''), ';')] AS years,
           (SELECT list(CAST(org_id AS VARCHAR)) FROM organisations) AS known
    FROM flow_records f
), failing AS (
    SELECT query_year, amount_usd, 'amount_missing' AS finding FROM checked WHERE amount_usd IS NULL
    UNION ALL SELECT query_year, amount_usd, 'amount_negative' FROM checked WHERE amount_usd < 0
    UNION ALL SELECT query_year, amount_usd, 'status_unknown' FROM checked
        WHERE coalesce(status, '') NOT IN ('paid', 'commitment', 'pledge')
    UNION ALL SELECT query_year, amount_usd, 'payment_undated' FROM checked WHERE status = 'paid' AND flow_date IS NULL
    UNION ALL SELECT query_year, amount_usd, 'year_unusable' FROM checked
        WHERE NOT list_has_all([CAST(y AS VARCHAR) FOR y IN range(2000, 2024)], years)
    UNION ALL SELECT query_year, amount_usd, 'source_unknown' FROM checked WHERE NOT list_has_all(known, sources)
    UNION ALL SELECT query_year, amount_usd, 'destination_unplaced' FROM checked
        WHERE coalesce(dest_location_name, '') NOT LIKE '%;%'
          AND coalesce(dest_location_name, '') NOT IN (SELECT name_fts FROM countries WHERE name_fts IS NOT NULL)
    UNION ALL SELECT query_year, amount_usd, 'flow_repeated' FROM checked c
        WHERE EXISTS (SELECT 1 FROM flow_records o WHERE o.id = c.id
                      AND (o.query_year < c.query_year OR (o.query_year = c.query_year AND o.row_ordinal < c.row_ordinal)))
)
SELECT query_year, finding, count(*) AS rows, coalesce(sum(amount_usd), 0) AS amount_usd FROM failing GROUP BY ALL
