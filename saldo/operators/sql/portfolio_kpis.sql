SELECT count(*) AS rows_out,
  CAST(coalesce(sum(deuda_pendiente), 0) AS DECIMAL(18,2)) AS deuda_total,
  count_if(deuda_pendiente > 0) AS ventas_con_deuda,
  CAST(coalesce(max(deuda_pendiente), 0) AS DECIMAL(18,2)) AS top_deuda_max
FROM contract_ledger
