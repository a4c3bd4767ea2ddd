-- Hand coding first, reported types otherwise; NGO -> NGOs, UN agency -> UN Multi;
-- a '; '-joined value keeps its common part or becomes 'Other'.
WITH cs AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, org_type, private_money
    FROM org_coding WHERE side = 'source'
), cd AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, org_type
    FROM org_coding WHERE side = 'destination'
), x AS (
    SELECT f.row_ordinal,
           CASE WHEN cs.org_type IS NULL OR cs.org_type = ''
                THEN regexp_replace(f.source_org_type, '\bNGO\b', 'NGOs', 'g') ELSE cs.org_type END AS s1,
           CASE WHEN cd.org_type IS NULL OR cd.org_type = ''
                THEN regexp_replace(f.dest_org_type, '\bNGO\b', 'NGOs', 'g') ELSE cd.org_type END AS d1,
           CASE WHEN cs.private_money IS NULL OR cs.private_money = ''
                THEN CASE WHEN f.source_org_type = 'Private organization/foundation' THEN 'private' ELSE 'no' END
                ELSE cs.private_money END AS pm
    FROM flow_records f
    LEFT JOIN cs ON cs.org_id = f.source_org_id
    LEFT JOIN cd ON cd.org_id = f.dest_org_id
), y AS (
    SELECT row_ordinal,
           regexp_replace(s1, '\bUN agency\b', 'UN Multi', 'g') AS s2,
           replace(d1, 'UN agency', 'UN Multi') AS d2,
           pm
    FROM x
)
SELECT row_ordinal,
       CASE WHEN contains(s2, ';') THEN
            CASE WHEN len(list_distinct(string_split(s2, '; '))) = 1 THEN string_split(s2, '; ')[1] ELSE 'Other' END
            ELSE s2 END AS source_orgtype,
       CASE WHEN contains(d2, ';') THEN
            CASE WHEN len(list_distinct(string_split(d2, '; '))) = 1 THEN string_split(d2, '; ')[1] ELSE 'Other' END
            ELSE d2 END AS destination_orgtype,
       pm AS source_privatemoney
FROM y
