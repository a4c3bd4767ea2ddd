-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Restated flows flagged by their destination's eligibility that year.
SELECT row_ordinal, dummy, year, oda_eligible FROM eligibility_flagged
