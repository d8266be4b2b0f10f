-- Every day's ledger in full, then runs of days with equal figures.
SELECT codigo_proforma, min(dia) AS desde, max(dia) AS hasta, deuda, pagado
FROM (
  SELECT *, dia - CAST(row_number() OVER (PARTITION BY codigo_proforma, deuda, pagado ORDER BY dia) AS INTEGER) AS tramo
  FROM (
    SELECT s.codigo_proforma, s.dia,
      CAST(sum(greatest(s.precio - coalesce(p.pagado, 0), 0)) AS DECIMAL(18,2)) AS deuda,
      CAST(sum(coalesce(p.pagado, 0)) AS DECIMAL(18,2)) AS pagado
    FROM (
      SELECT v.*, CAST(d.dia AS DATE) AS dia
      FROM (
        SELECT id_proceso, codigo_proforma, fecha_minuta, estado,
          coalesce(precio_venta_depa_soles, 0) + coalesce(precio_estacionamiento_proforma, 0) + coalesce(precio_deposito_proforma, 0) AS precio
        FROM sales_any_state WHERE codigo_proforma IS NOT NULL
      ) v
      JOIN (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS dia) d ON v.fecha_minuta <= d.dia
    ) s
    ASOF LEFT JOIN (
      SELECT id_proceso, CAST(timezone('UTC', cambiado_en) AS DATE) AS dia, estado_anterior
      FROM cambios_estado WHERE cambiado_en IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id_proceso, CAST(timezone('UTC', cambiado_en) AS DATE) ORDER BY cambiado_en, id_cambio) = 1
    ) c ON c.id_proceso = s.id_proceso AND s.dia < c.dia
    ASOF LEFT JOIN (
      SELECT codigo_proforma, dia, sum(monto) OVER (PARTITION BY codigo_proforma ORDER BY dia) AS pagado
      FROM (
        SELECT codigo_proforma, CAST(timezone('UTC', registrado_en) AS DATE) AS dia, coalesce(sum(monto_pagado), 0) AS monto
        FROM pagos_leveled WHERE nivel = 'contrato' AND registrado_en IS NOT NULL GROUP BY ALL
      )
    ) p ON p.codigo_proforma = s.codigo_proforma AND s.dia >= p.dia
    WHERE CASE WHEN c.id_proceso IS NULL THEN s.estado ELSE c.estado_anterior END = 'Activo'
    GROUP BY s.codigo_proforma, s.dia
  )
)
GROUP BY codigo_proforma, tramo, deuda, pagado
