SELECT codigo_proforma, row_number() OVER w AS orden, fecha, tipo, id_movimiento, importe,
  CAST(sum(importe) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS saldo
FROM (
  SELECT u.codigo_proforma, q.fecha_vcto AS fecha, 'cargo' AS tipo, q.id_cuota AS id_movimiento, coalesce(q.monto_programado, 0) AS importe
  FROM cuotas q JOIN unidades u ON u.id = q.unidad_id WHERE q.estado IS DISTINCT FROM 'anulado'
  UNION ALL
  SELECT u.codigo_proforma, a.fecha_abono, 'abono', a.id_abono, -coalesce(a.monto, 0)
  FROM abonos_cuota a JOIN cuotas q USING (id_cuota) JOIN unidades u ON u.id = q.unidad_id
)
WHERE codigo_proforma IS NOT NULL
WINDOW w AS (PARTITION BY codigo_proforma ORDER BY fecha NULLS LAST, tipo DESC, id_movimiento)
