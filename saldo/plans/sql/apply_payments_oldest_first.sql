SELECT id_cuota, cliente, unidad, fecha_vcto, monto_programado,
  CAST(greatest(least(need, money - earlier), 0) AS DECIMAL(18,2)) AS aplicado,
  CAST(monto_programado - greatest(least(need, money - earlier), 0) AS DECIMAL(18,2)) AS saldo
FROM (
  SELECT *, coalesce(sum(need) OVER (PARTITION BY cliente, unidad ORDER BY fecha_vcto NULLS LAST, id_cuota
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM (
    SELECT q.id_cuota, c.nombres_cliente AS cliente, u.codigo_proforma AS unidad, q.fecha_vcto, q.monto_programado,
      greatest(coalesce(q.monto_programado, 0), 0) AS need, greatest(coalesce(p.total, 0), 0) AS money
    FROM cuotas q JOIN unidades u ON u.id = q.unidad_id JOIN clientes c ON c.id = q.cliente_id
    LEFT JOIN (SELECT cliente, unidad, sum(monto) AS total FROM pagos_cliente GROUP BY ALL) p
      ON p.cliente = c.nombres_cliente AND p.unidad = u.codigo_proforma
    WHERE q.estado IN ('pendiente', 'por_cobrar')
  )
)
