SELECT q.id_cuota, c.nombres_cliente AS cliente, c.documento, u.codigo_proforma AS unidad,
  q.monto_programado, q.fecha_vcto,
  CAST(date_diff('day', q.fecha_vcto, (SELECT as_of FROM params)) AS INTEGER) AS dias_mora
FROM cuotas q
JOIN unidades u ON q.unidad_id = u.id
JOIN clientes c ON q.cliente_id = c.id
WHERE q.estado IN ('pendiente', 'por_cobrar') AND q.fecha_vcto < (SELECT as_of FROM params)
