-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- Constant-price totals by year, destination type, NGO type and status, mirrors included.
SELECT year, destination_orgtype, destination_ngotype, status,
       coalesce(sum(amount_usd_defl), 0) AS amount_usd_defl
FROM curated GROUP BY ALL
