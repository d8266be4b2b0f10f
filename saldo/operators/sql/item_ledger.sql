SELECT * FROM item_ledger
