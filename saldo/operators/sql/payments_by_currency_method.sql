SELECT moneda, metodo_pago, count(*) AS filas,
  CAST(coalesce(sum(monto_pagado), 0) AS DECIMAL(18,2)) AS monto
FROM pagos_recibidos GROUP BY moneda, metodo_pago
