SELECT codigo_proforma, documento_cliente, codigo_unidad, tipo_item, codigo_item, fecha_pago,
  monto_pagado, moneda, metodo_pago, referencia, observaciones, registrado_en, motivo
FROM (
  SELECT *, CASE
    WHEN monto_pagado IS NULL THEN 'monto_nulo'
    WHEN coalesce(regexp_replace(codigo_proforma, '^\s+|\s+$', '', 'g') = '', true) THEN 'sin_contrato'
    WHEN fecha_pago IS NOT NULL AND dia_pago IS NULL THEN 'fecha_invalida'
    WHEN tipo_blank <> codigo_blank THEN 'medio_etiquetado'
  END AS motivo
  FROM pagos_tagged
) WHERE motivo IS NOT NULL
