SELECT c.*, d.snapshot_date
FROM contract_ledger c
CROSS JOIN (VALUES (DATE '2026-06-29'), (DATE '2026-06-30')) d(snapshot_date)
