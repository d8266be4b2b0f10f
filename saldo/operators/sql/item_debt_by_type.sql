SELECT l.tipo_item, count(i.tipo_item) AS items,
  CAST(coalesce(sum(i.precio_item), 0) AS DECIMAL(18,2)) AS precio_total,
  CAST(coalesce(sum(i.total_pagado), 0) AS DECIMAL(18,2)) AS pagado_total,
  CAST(coalesce(sum(i.deuda_item), 0) AS DECIMAL(18,2)) AS deuda_total,
  count_if(i.n_pagos > 0) AS items_con_pago
FROM (VALUES ('departamento'), ('estacionamiento'), ('deposito')) l(tipo_item)
LEFT JOIN item_ledger i ON i.tipo_item = l.tipo_item
GROUP BY l.tipo_item
