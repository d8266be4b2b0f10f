SELECT codigo_proforma, proyecto, cliente, asesor,
  format('{:,.2f}', CAST(deuda_pendiente AS DOUBLE)) AS deuda,
  format('{:,.2f}', CAST(total_pagado AS DOUBLE)) AS pagado,
  format('{:,.2f}', CAST(precio_total_venta AS DOUBLE)) AS total_venta,
  format('{:,.1f}', avance_pct * 100.0) || '%' AS avance,
  tipo_compra
FROM contract_ledger
ORDER BY deuda_pendiente DESC, codigo_proforma ASC NULLS LAST, codigo_unidad ASC NULLS LAST
LIMIT 10
