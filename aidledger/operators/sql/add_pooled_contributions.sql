-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Latest-year pooled fund payments added to imputed aid.
SELECT donor, year, total_imha, missing_cerf FROM topped
