SELECT * FROM paid_by_contract
