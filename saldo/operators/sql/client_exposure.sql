SELECT documento_cliente, count(DISTINCT codigo_proforma) AS contratos, count(*) AS filas,
  CAST(sum(deuda_pendiente) AS DECIMAL(18,2)) AS deuda_total,
  CAST(sum(total_pagado) AS DECIMAL(18,2)) AS pagado_total,
  max(deuda_pendiente) AS deuda_maxima
FROM contract_ledger WHERE documento_cliente IS NOT NULL GROUP BY documento_cliente
