SELECT id_cuota, estado, monto_programado, fecha_vcto, abonado, saldo, fecha_saldada,
  CAST(fecha_saldada - fecha_vcto AS INTEGER) AS dias_atraso,
  CASE WHEN estado IN ('pendiente', 'por_cobrar') AND saldo <= 0 THEN 'abierta_ya_pagada'
       WHEN saldo > 0 AND coalesce(estado NOT IN ('pendiente', 'por_cobrar', 'anulado'), true) THEN 'cerrada_con_saldo'
       ELSE 'conforme' END AS conciliacion
FROM (
  SELECT q.*, CAST(coalesce(r.total, 0) AS DECIMAL(18,2)) AS abonado,
    CAST(q.monto_programado - coalesce(r.total, 0) AS DECIMAL(18,2)) AS saldo,
    (SELECT min(d.dia) FROM dias d WHERE d.id_cuota = q.id_cuota AND d.total >= q.monto_programado
       AND NOT EXISTS (SELECT 1 FROM dias e WHERE e.id_cuota = q.id_cuota AND e.dia > d.dia
                       AND e.total < q.monto_programado)) AS fecha_saldada
  FROM cuotas q LEFT JOIN (SELECT id_cuota, sum(monto) AS total FROM abonos_cuota GROUP BY id_cuota) r USING (id_cuota)
)
