SELECT p.codigo_proforma, p.documento_cliente, p.codigo_unidad, p.tipo_item, p.codigo_item, p.fecha_pago,
  p.monto_pagado, p.moneda, p.metodo_pago, p.referencia, p.observaciones, p.registrado_en,
  p.tipo_norm, p.codigo_norm,
  CASE WHEN NOT EXISTS (SELECT 1 FROM sales_base s WHERE s.codigo_proforma = p.codigo_proforma) THEN 'contrato_desconocido'
       WHEN p.tipo_norm NOT IN ('departamento', 'estacionamiento', 'deposito') THEN 'tipo_no_reconocido'
       ELSE 'codigo_no_coincide' END AS motivo
FROM pagos_leveled p
WHERE p.nivel = 'item'
  AND NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.codigo_proforma = p.codigo_proforma
                  AND i.tipo_item = p.tipo_norm AND i.codigo_item = p.codigo_norm)
