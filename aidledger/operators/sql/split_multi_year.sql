-- One row per ';'-separated usage year, amount divided equally among the parts.
WITH parts AS (
    SELECT row_ordinal, id, amount_usd, dest_usage_year,
           string_split(dest_usage_year, ';') AS ps
    FROM flow_records
), one AS (
    SELECT row_ordinal, id, amount_usd, dest_usage_year, len(ps) AS n, unnest(ps) AS p
    FROM parts
)
SELECT row_ordinal, id,
       TRY_CAST(nullif(trim(p), '') AS INTEGER) AS year,
       amount_usd / n AS amount_usd,
       coalesce(contains(dest_usage_year, ';'), false) AS multiyear
FROM one
