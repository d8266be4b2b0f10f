SELECT p.codigo_proforma, p.documento_cliente, p.codigo_unidad, p.tipo_item, p.codigo_item, p.fecha_pago, p.monto_pagado,
  p.moneda, p.metodo_pago, p.referencia, p.observaciones, p.registrado_en,
  coalesce(a.codigo, b.codigo, c.codigo) AS codigo_propuesto,
  CASE WHEN a.codigo IS NOT NULL THEN 'codigo' WHEN b.codigo IS NOT NULL THEN 'unidad'
       WHEN c.codigo IS NOT NULL THEN 'documento' ELSE 'ninguna' END AS regla
FROM pagos_recibidos p
LEFT JOIN solo_uno a ON a.regla = 'codigo' AND a.clave = lower(regexp_replace(p.codigo_proforma, '^\s+|\s+$', '', 'g'))
LEFT JOIN solo_uno b ON b.regla = 'unidad' AND b.clave = lower(regexp_replace(p.codigo_unidad, '^\s+|\s+$', '', 'g'))
LEFT JOIN solo_uno c ON c.regla = 'documento' AND c.clave = lower(regexp_replace(p.documento_cliente, '^\s+|\s+$', '', 'g'))
WHERE coalesce(regexp_replace(p.codigo_proforma, '^\s+|\s+$', '', 'g'), '') = ''
   OR p.codigo_proforma NOT IN (SELECT codigo_proforma FROM procesos WHERE codigo_proforma IS NOT NULL)
