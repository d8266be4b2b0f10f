SELECT m.mes,
  CAST(count(c.monto_programado) + count_if(c.id_cuota IS NOT NULL AND c.monto_programado IS NULL) AS BIGINT) AS cuotas,
  CAST(coalesce(sum(c.monto_programado), 0) AS DECIMAL(18,2)) AS programado,
  r.tasa AS tasa_cobro,
  CAST(coalesce(sum(c.monto_programado), 0) AS DOUBLE) * r.tasa AS cobro_esperado
FROM (
  SELECT CAST(date_trunc('month', as_of) + to_months(CAST(i AS INTEGER)) AS DATE) AS mes
  FROM params, range(1, 7) t(i)
) m
CROSS JOIN (
  SELECT CASE WHEN v.vencido = 0 THEN 0.0 ELSE CAST(p.cobrado AS DOUBLE) / CAST(v.vencido AS DOUBLE) END AS tasa
  FROM (
    SELECT coalesce(sum(monto_programado), 0) AS vencido FROM cuotas, params
    WHERE fecha_vcto >= CAST(date_trunc('month', as_of) - INTERVAL 11 MONTH AS DATE) AND fecha_vcto < as_of
      AND coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) <> 'anulado', true)
  ) v, (
    SELECT coalesce(sum(monto), 0) AS cobrado FROM pagos_cliente, params
    WHERE fecha_pago >= CAST(date_trunc('month', as_of) - INTERVAL 11 MONTH AS DATE) AND fecha_pago < as_of
  ) p
) r
LEFT JOIN cuotas c
  ON c.estado IN ('pendiente', 'por_cobrar') AND CAST(date_trunc('month', c.fecha_vcto) AS DATE) = m.mes
GROUP BY m.mes, r.tasa
