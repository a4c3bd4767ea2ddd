-- @include deflator_steps.inc
-- @include donor_steps.inc
-- World Bank contributions times the base-year concessional fraction times the trend share.
SELECT donor, year, ida_nowcast FROM nowcast_ida
