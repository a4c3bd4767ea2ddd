-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- The latest year's choice between reported and official figures.
SELECT donor, year, total_bilat, total_imha, prelim_source FROM reconciled
