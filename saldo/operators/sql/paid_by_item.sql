SELECT * FROM paid_by_item
