SELECT mes, tramo_anterior, tramo_actual, count(*) AS contratos,
  count(*) / sum(count(*)) OVER (PARTITION BY mes, tramo_anterior) AS proporcion
FROM (
  SELECT mes, tramo AS tramo_actual, lag(tramo) OVER (PARTITION BY codigo_proforma ORDER BY mes) AS tramo_anterior
  FROM (
    SELECT codigo_proforma, mes, CASE WHEN d IS NULL THEN 'al_dia' WHEN d <= 30 THEN '1-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90' ELSE '91+' END AS tramo
    FROM (
      SELECT i.codigo_proforma, m.mes,
        m.mes - min(i.fecha_vcto) FILTER (i.fecha_vcto < m.mes AND (coalesce(i.estado IN ('pendiente', 'por_cobrar'), false) OR i.abonado > m.mes)) AS d
      FROM (SELECT last_day(CAST(unnest(generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE)) AS mes) m
      JOIN (
        SELECT u.codigo_proforma, q.fecha_vcto, q.estado, (SELECT max(fecha_abono) FROM abonos_cuota a WHERE a.id_cuota = q.id_cuota) AS abonado,
          min(q.fecha_vcto) OVER (PARTITION BY u.codigo_proforma) AS desde
        FROM cuotas q JOIN unidades u ON u.id = q.unidad_id
        WHERE q.fecha_vcto IS NOT NULL AND q.estado IS DISTINCT FROM 'anulado' AND u.codigo_proforma IS NOT NULL
      ) i ON i.desde <= m.mes
      GROUP BY i.codigo_proforma, m.mes
    )
  )
)
WHERE tramo_anterior IS NOT NULL
GROUP BY mes, tramo_anterior, tramo_actual
