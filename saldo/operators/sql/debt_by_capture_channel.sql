SELECT nullif(lower(regexp_replace(medio_captacion, '^\s+|\s+$', '', 'g')), '') AS canal,
  count(*) AS ventas,
  CAST(sum(precio_total_venta) AS DECIMAL(18,2)) AS precio_total,
  CAST(sum(deuda_pendiente) AS DECIMAL(18,2)) AS deuda_total,
  count_if(deuda_pendiente > 0) AS ventas_con_deuda
FROM contract_ledger GROUP BY 1
