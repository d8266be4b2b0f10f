SELECT codigo_proforma, documento_cliente, codigo_unidad, tipo_item, codigo_item, fecha_pago,
  monto_pagado, moneda, metodo_pago, referencia, observaciones, registrado_en, count(*) AS veces
FROM pagos_recibidos GROUP BY ALL HAVING count(*) >= 2
