SELECT cliente, count(DISTINCT unidad) AS unidades,
  CAST(coalesce(sum(total_por_cobrar), 0) AS DECIMAL(18,2)) AS por_cobrar,
  CAST(coalesce(sum(total_pagado), 0) AS DECIMAL(18,2)) AS pagado,
  CAST(coalesce(sum(saldo_pendiente), 0) AS DECIMAL(18,2)) AS saldo,
  max(dias_mora) AS max_dias_mora
FROM balances GROUP BY cliente
