-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Total public humanitarian assistance per year.
SELECT year, coalesce(sum(total_donor_ha), 0) AS total_public_iha FROM government GROUP BY year
