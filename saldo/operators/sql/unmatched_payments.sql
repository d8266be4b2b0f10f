SELECT p.codigo_proforma, p.documento_cliente, p.codigo_unidad, p.tipo_item, p.codigo_item, p.fecha_pago,
  p.monto_pagado, p.moneda, p.metodo_pago, p.referencia, p.observaciones, p.registrado_en,
  CASE WHEN coalesce(regexp_replace(p.codigo_proforma, '^\s+|\s+$', '', 'g') = '', true) THEN 'sin_codigo'
       WHEN NOT EXISTS (SELECT 1 FROM procesos k WHERE k.codigo_proforma = p.codigo_proforma) THEN 'desconocido'
       ELSE 'fuera_de_alcance' END AS motivo
FROM pagos_recibidos p
WHERE NOT EXISTS (SELECT 1 FROM sales_base s WHERE s.codigo_proforma = p.codigo_proforma)
