SELECT date_trunc('month', dia_pago)::DATE AS mes, nivel, count(*) AS pagos,
  CAST(coalesce(sum(monto_pagado), 0) AS DECIMAL(18,2)) AS monto
FROM pagos_leveled WHERE dia_pago IS NOT NULL GROUP BY 1, 2
