-- Committee (20001) plus multilateral (20002) humanitarian aid per recipient and year, plus the
-- refugee agencies' gross minus humanitarian spending where a multilateral row exists.
WITH rows AS (
    SELECT * FROM oecd_cube WHERE cube = 'DAC2A' AND year BETWEEN 2000 AND 2022
), refugee AS (
    SELECT TRY_CAST(code AS BIGINT) AS code FROM code_lists
    WHERE list_name = 'share_override' AND (contains(label, 'Refugee') OR contains(label, 'Works'))
), d AS (
    SELECT recipient, year, coalesce(sum(value), 0) AS d FROM rows
    WHERE donor_code = 20001 AND aid_type_code = 216 GROUP BY recipient, year
), m AS (
    SELECT recipient, year, coalesce(sum(value), 0) AS m FROM rows
    WHERE donor_code = 20002 AND aid_type_code = 216 GROUP BY recipient, year
), u AS (
    SELECT recipient, year,
           coalesce(sum(CASE WHEN aid_type_code = 240 THEN value END), 0)
             - coalesce(sum(CASE WHEN aid_type_code = 216 THEN value END), 0) AS u
    FROM rows WHERE donor_code IN (SELECT code FROM refugee) GROUP BY recipient, year
), keys AS (
    SELECT recipient, year FROM d UNION SELECT recipient, year FROM m
)
SELECT k.recipient, k.year,
       coalesce(d.d, 0) + CASE WHEN m.m IS NOT NULL THEN m.m + coalesce(u.u, 0) ELSE 0 END AS value
FROM keys k
LEFT JOIN d ON d.recipient IS NOT DISTINCT FROM k.recipient AND d.year IS NOT DISTINCT FROM k.year
LEFT JOIN m ON m.recipient IS NOT DISTINCT FROM k.recipient AND m.year IS NOT DISTINCT FROM k.year
LEFT JOIN u ON u.recipient IS NOT DISTINCT FROM k.recipient AND u.year IS NOT DISTINCT FROM k.year
