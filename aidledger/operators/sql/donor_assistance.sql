-- @include deflator_steps.inc
-- @include donor_steps.inc
-- Bilateral, imputed and EU parts per donor and year and their sum.
SELECT donor, year, total_bilat, total_imha, eu_imha, total_iha FROM assistance
