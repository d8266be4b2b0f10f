SELECT date_trunc('month', fecha_vcto)::DATE AS mes, count(*) AS cuotas,
  CAST(coalesce(sum(monto_programado), 0) AS DECIMAL(18,2)) AS monto,
  count_if(monto_programado IS NULL) AS cuotas_sin_monto
FROM cuotas WHERE estado IN ('pendiente', 'por_cobrar') AND fecha_vcto IS NOT NULL GROUP BY 1
