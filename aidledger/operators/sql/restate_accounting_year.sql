-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Paid flows moved to their payment year and deflated again at that year.
SELECT row_ordinal, dummy, year, amount_usd_defl, amount_usd_defl_millions FROM restated
