-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- Constant-price funding to response plans by year, reported global cluster and status.
SELECT year,
       CASE WHEN contains(dest_global_cluster, ';') THEN 'Multiple sectors specified' ELSE dest_global_cluster END
           AS sector,
       status, coalesce(sum(amount_usd_defl), 0) AS amount_usd_defl
FROM curated
WHERE dest_plan_id IS NOT NULL AND dest_plan_id <> ''
GROUP BY ALL
