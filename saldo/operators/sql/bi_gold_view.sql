SELECT l.*,
  CAST(coalesce(i.pagado_items, 0) AS DECIMAL(18,2)) AS pagado_items,
  CAST(coalesce(i.n_pagos_items, 0) AS BIGINT) AS n_pagos_items,
  CAST(coalesce(h.n, 0) AS BIGINT) AS pagos_medio_etiquetados,
  CAST(coalesce(q.por_cobrar, 0) AS DECIMAL(18,2)) AS por_cobrar_cuotas,
  CAST(coalesce(q.abiertas, 0) AS BIGINT) AS cuotas_abiertas,
  CAST(coalesce(q.vencidas, 0) AS BIGINT) AS cuotas_vencidas,
  CAST(CASE WHEN q.primera IS NOT NULL THEN greatest(date_diff('day', q.primera, (SELECT as_of FROM params)), 0) END AS INTEGER) AS max_dias_mora_cuotas,
  CAST(coalesce(c.pagado, 0) AS DECIMAL(18,2)) AS pagado_cliente,
  CAST(coalesce(q.por_cobrar, 0) - coalesce(c.pagado, 0) AS DECIMAL(18,2)) AS saldo_cuotas
FROM contract_ledger l
LEFT JOIN (
  SELECT codigo_proforma, coalesce(sum(monto_pagado), 0) AS pagado_items, count(monto_pagado) AS n_pagos_items
  FROM pagos_leveled WHERE nivel = 'item' AND codigo_proforma IS NOT NULL GROUP BY 1
) i ON i.codigo_proforma = l.codigo_proforma
LEFT JOIN (
  SELECT codigo_proforma, count(*) AS n FROM pagos_leveled
  WHERE nivel = 'ninguno' AND codigo_proforma IS NOT NULL GROUP BY 1
) h ON h.codigo_proforma = l.codigo_proforma
LEFT JOIN (
  SELECT u.codigo_proforma, sum(c.monto_programado) AS por_cobrar, count(*) AS abiertas,
    count_if(c.fecha_vcto < (SELECT as_of FROM params)) AS vencidas, min(c.fecha_vcto) AS primera
  FROM cuotas c JOIN unidades u ON c.unidad_id = u.id
  WHERE c.estado IN ('pendiente', 'por_cobrar') AND u.codigo_proforma IS NOT NULL
  GROUP BY 1
) q ON q.codigo_proforma = l.codigo_proforma
LEFT JOIN (
  SELECT unidad, sum(monto) AS pagado FROM pagos_cliente WHERE unidad IS NOT NULL GROUP BY 1
) c ON c.unidad = l.codigo_proforma
