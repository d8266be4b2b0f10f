SELECT * FROM paid_by_client_unit
