SELECT l.prioridad, count(c.prioridad) AS ventas,
  CAST(coalesce(sum(c.deuda_pendiente), 0) AS DECIMAL(18,2)) AS deuda_total,
  CAST(coalesce(sum(c.total_pagado), 0) AS DECIMAL(18,2)) AS pagado_total
FROM (VALUES ('sin_deuda'), ('baja'), ('media'), ('alta')) l(prioridad)
LEFT JOIN contract_ledger c ON c.prioridad = l.prioridad
GROUP BY l.prioridad
