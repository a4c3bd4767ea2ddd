-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- Constant-price totals by year, destination country and status, mirrors included.
SELECT year, destination_org_country, status, coalesce(sum(amount_usd_defl), 0) AS amount_usd_defl
FROM curated GROUP BY ALL
