-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- The curated ledger: de-duplicated, split, classified, flagged, deflated and mirrored.
SELECT * FROM curated
