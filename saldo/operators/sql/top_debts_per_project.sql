SELECT proyecto, puesto, codigo_proforma, codigo_unidad, cliente, asesor, deuda_pendiente
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY proyecto ORDER BY deuda_pendiente DESC,
      codigo_proforma ASC NULLS LAST, codigo_unidad ASC NULLS LAST) AS INTEGER) AS puesto
  FROM contract_ledger
) WHERE puesto <= 3
