SELECT proyecto, count(*) AS ventas,
  CAST(sum(precio_total_venta) AS DECIMAL(18,2)) AS precio_total,
  CAST(sum(total_pagado) AS DECIMAL(18,2)) AS pagado_total,
  CAST(sum(deuda_pendiente) AS DECIMAL(18,2)) AS deuda_total,
  count_if(deuda_pendiente > 0) AS ventas_con_deuda,
  CASE WHEN sum(precio_total_venta) = 0 THEN 0.0
       ELSE CAST(sum(total_pagado) AS DOUBLE) / CAST(sum(precio_total_venta) AS DOUBLE) END AS avance
FROM contract_ledger GROUP BY proyecto
