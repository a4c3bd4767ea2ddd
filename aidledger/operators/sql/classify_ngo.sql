-- Hand-coded NGO type, else derived from the reported subtype of an 'NGO' destination.
WITH cd AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, ngo_type
    FROM org_coding WHERE side = 'destination'
), parts AS (
    SELECT f.row_ordinal, f.dest_org_type, cd.ngo_type,
           list_distinct(list_transform(string_split(coalesce(f.dest_org_subtype, ''), '; '),
               lambda p: regexp_replace(
                        CASE WHEN trim(p) = '' THEN 'Undefined NGO'
                             ELSE regexp_replace(p, ' NGO| organization/foundation/individual', '', 'g') || ' NGO' END,
                        '^Affiliated', 'Internationally Affiliated'))) AS ps
    FROM flow_records f
    LEFT JOIN cd ON cd.org_id = f.dest_org_id
)
SELECT row_ordinal,
       CASE WHEN ngo_type IS NOT NULL AND ngo_type <> '' THEN ngo_type
            WHEN dest_org_type = 'NGO' THEN CASE WHEN len(ps) = 1 THEN ps[1] ELSE 'Other' END
       END AS destination_ngotype
FROM parts
