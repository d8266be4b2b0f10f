SELECT codigo_proforma, deuda_ayer, deuda_hoy, pagado_ayer, pagado_hoy,
  CASE WHEN deuda_ayer IS NULL THEN 'alta'
       WHEN deuda_hoy IS NULL THEN 'baja'
       WHEN deuda_ayer = 0 AND deuda_hoy > 0 THEN 'nuevo_deudor'
       WHEN pagado_hoy > pagado_ayer THEN 'pago_recibido'
       ELSE 'otro' END AS cambio
FROM (
  SELECT codigo_proforma,
    CAST(sum(greatest(precio - pagado, 0)) FILTER (dia = DATE '2026-06-29') AS DECIMAL(18,2)) AS deuda_ayer,
    CAST(sum(greatest(precio - pagado, 0)) FILTER (dia = DATE '2026-06-30') AS DECIMAL(18,2)) AS deuda_hoy,
    CAST(sum(pagado) FILTER (dia = DATE '2026-06-29') AS DECIMAL(18,2)) AS pagado_ayer,
    CAST(sum(pagado) FILTER (dia = DATE '2026-06-30') AS DECIMAL(18,2)) AS pagado_hoy
  FROM (
    SELECT d.dia, s.codigo_proforma,
      coalesce(s.precio_venta_depa_soles, 0) + coalesce(s.precio_estacionamiento_proforma, 0)
        + coalesce(s.precio_deposito_proforma, 0) AS precio,
      coalesce((SELECT sum(p.monto_pagado) FROM pagos_leveled p
                WHERE p.nivel = 'contrato' AND p.codigo_proforma = s.codigo_proforma
                  AND CAST(timezone('UTC', p.registrado_en) AS DATE) <= d.dia), 0) AS pagado
    FROM sales_any_state s
    CROSS JOIN (VALUES (DATE '2026-06-29'), (DATE '2026-06-30')) d(dia)
    LEFT JOIN (
      SELECT id_proceso, dia, estado_anterior FROM cambios_estado
      JOIN (VALUES (DATE '2026-06-29'), (DATE '2026-06-30')) v(dia)
        ON CAST(timezone('UTC', cambiado_en) AS DATE) > dia
      QUALIFY row_number() OVER (PARTITION BY id_proceso, dia ORDER BY cambiado_en, id_cambio) = 1
    ) c ON c.id_proceso = s.id_proceso AND c.dia = d.dia
    WHERE s.codigo_proforma IS NOT NULL AND s.fecha_minuta <= d.dia
      AND CASE WHEN c.id_proceso IS NULL THEN s.estado ELSE c.estado_anterior END = 'Activo'
  )
  GROUP BY codigo_proforma
)
WHERE deuda_ayer IS DISTINCT FROM deuda_hoy OR pagado_ayer IS DISTINCT FROM pagado_hoy
