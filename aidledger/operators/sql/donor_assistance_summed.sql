-- @include deflator_steps.inc
-- @include donor_steps.inc
-- The published donor table: total humanitarian assistance per year and donor, aggregate donors left out.
SELECT year, donor, total_iha FROM assistance WHERE NOT coalesce(contains(donor, ', Total'), false)
