SELECT d.snapshot_date, count(*) AS ventas,
  CAST(sum(greatest(s.precio_total_venta - coalesce(p.total, 0), 0)) AS DECIMAL(18,2)) AS deuda_total,
  CAST(sum(coalesce(p.total, 0)) AS DECIMAL(18,2)) AS pagado_total,
  count_if(greatest(s.precio_total_venta - coalesce(p.total, 0), 0) > 0) AS ventas_con_deuda
FROM (
  SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS snapshot_date
  FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
) d
CROSS JOIN sales_base s
LEFT JOIN (
  SELECT d2.snapshot_date, k.codigo_proforma, coalesce(sum(k.monto_pagado), 0) AS total
  FROM (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS snapshot_date
    FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
  ) d2
  JOIN pagos_leveled k
    ON k.nivel = 'contrato' AND k.codigo_proforma IS NOT NULL
   AND CAST(timezone('UTC', k.registrado_en) AS DATE) <= d2.snapshot_date
  GROUP BY ALL
) p ON p.snapshot_date = d.snapshot_date AND p.codigo_proforma = s.codigo_proforma
GROUP BY d.snapshot_date
