-- Hand-coded delivery channel, else the fixed map of the whole reported destination type.
WITH cd AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, delivery_channel
    FROM org_coding WHERE side = 'destination'
), channel_map(org_type, channel) AS (
    VALUES ('NGO', 'NGOs and CSOs'), ('UN agency', 'UN Multi'), ('Pooled fund', 'UN Multi'),
           ('Government', 'Public Sector'), ('Inter-governmental', 'Public Sector'),
           ('Red Cross/Red Crescent', 'RCRC'), ('Private organization/foundation', 'Other'),
           ('Other', 'Other'), ('Financial institution', 'Other multi'),
           ('Uncategorized', 'Uncategorized'), ('Multi-channel', 'Multi-channel')
)
SELECT f.row_ordinal,
       CASE WHEN cd.delivery_channel IS NOT NULL AND cd.delivery_channel <> '' THEN cd.delivery_channel
            ELSE m.channel END AS destination_deliverychannel
FROM flow_records f
LEFT JOIN cd ON cd.org_id = f.dest_org_id
LEFT JOIN channel_map m ON m.org_type = f.dest_org_type
