SELECT codigo_proforma, proyecto, cliente, asesor, deuda_pendiente, total_pagado, precio_total_venta,
  avance_pct, tipo_compra
FROM contract_ledger
ORDER BY deuda_pendiente DESC, codigo_proforma ASC NULLS LAST, codigo_unidad ASC NULLS LAST
LIMIT 10
