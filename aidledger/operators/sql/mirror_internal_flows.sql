-- Every row kept; a sign-flipped, side-swapped mirror for rows within one location.
SELECT row_ordinal, false AS dummy, amount_usd,
       CASE WHEN source_location_id = dest_location_id THEN true ELSE new_money END AS new_money_dest,
       source_org_id, dest_org_id, source_location_id, dest_location_id
FROM flow_records
UNION ALL
SELECT row_ordinal, true AS dummy, -amount_usd, true,
       dest_org_id, source_org_id, dest_location_id, source_location_id
FROM flow_records
WHERE source_location_id = dest_location_id
