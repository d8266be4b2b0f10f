SELECT l.nivel, count(p.nivel) AS filas,
  CAST(coalesce(sum(p.monto_pagado), 0) AS DECIMAL(18,2)) AS monto,
  count_if(p.nivel IS NOT NULL AND p.monto_pagado IS NULL) AS filas_sin_monto
FROM (VALUES ('contrato'), ('item'), ('ninguno')) l(nivel)
LEFT JOIN pagos_leveled p ON p.nivel = l.nivel
GROUP BY l.nivel
