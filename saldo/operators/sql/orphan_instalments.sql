SELECT q.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM unidades u WHERE u.id = q.unidad_id)
     AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id = q.cliente_id) THEN 'ambos'
    WHEN NOT EXISTS (SELECT 1 FROM unidades u WHERE u.id = q.unidad_id) THEN 'unidad'
    ELSE 'cliente' END AS motivo
FROM cuotas q
WHERE NOT EXISTS (SELECT 1 FROM unidades u WHERE u.id = q.unidad_id)
   OR NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id = q.cliente_id)
