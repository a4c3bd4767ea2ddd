-- Humanitarian activity records against the published donor-by-recipient figures.
WITH donors AS (
    SELECT DISTINCT code FROM code_lists WHERE list_name = 'donor' AND parent_code IN ('20001', '20006')
), activities AS (
    SELECT donor_code, recipient_code, year, sum(usd_disbursement_defl) AS amount FROM activity_records
    WHERE purpose_code BETWEEN 70000 AND 79999 AND recipient_code IS NOT NULL
      AND CAST(donor_code AS VARCHAR) IN (SELECT code FROM donors) GROUP BY ALL
), published AS (
    SELECT donor_code, recipient_code, year, sum(value) AS amount FROM oecd_cube
    WHERE cube = 'DAC2A' AND aid_type_code = 216 AND recipient_code IS NOT NULL
      AND coalesce(recipient, '') NOT LIKE '%, Total%'
      AND CAST(donor_code AS VARCHAR) IN (SELECT code FROM donors) GROUP BY ALL
)
SELECT coalesce(a.donor_code, p.donor_code) AS donor_code, coalesce(a.recipient_code, p.recipient_code) AS recipient_code,
       coalesce(a.year, p.year) AS year, coalesce(a.amount, 0) AS activity_value, coalesce(p.amount, 0) AS cube_value,
       coalesce(a.amount, 0) - coalesce(p.amount, 0) AS difference
FROM activities a FULL JOIN published p
  ON a.donor_code = p.donor_code AND a.recipient_code = p.recipient_code AND a.year IS NOT DISTINCT FROM p.year
