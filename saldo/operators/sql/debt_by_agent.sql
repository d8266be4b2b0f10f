SELECT asesor, count(*) AS ventas,
  CAST(sum(deuda_pendiente) AS DECIMAL(18,2)) AS deuda_total,
  CAST(sum(total_pagado) AS DECIMAL(18,2)) AS pagado_total,
  count_if(prioridad = 'alta') AS ventas_alta,
  CASE WHEN sum(precio_total_venta) = 0 THEN 0.0
       ELSE CAST(sum(total_pagado) AS DOUBLE) / CAST(sum(precio_total_venta) AS DOUBLE) END AS avance
FROM contract_ledger GROUP BY asesor
