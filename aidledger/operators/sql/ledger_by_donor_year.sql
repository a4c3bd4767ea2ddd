-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- Reported money by source country, year and status, and the part new to a country from outside it.
SELECT source_org_country, year, status, coalesce(sum(amount_usd_defl), 0) AS amount_usd_defl,
       coalesce(sum(amount_usd_defl) FILTER (new_money AND NOT domestic_response), 0) AS new_amount_usd_defl
FROM curated WHERE NOT dummy GROUP BY ALL
