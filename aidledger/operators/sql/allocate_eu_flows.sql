-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Reported EU flows shared among committee donors.
SELECT donor, year, fts_oda_imeu, fts_nonoda_imeu FROM eu_alloc
