SELECT * FROM contract_ledger
