-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Reported new money of committee governments and EU institutions by eligibility.
SELECT donor, year, fts_oda_ha, fts_nonoda_ha FROM reported
