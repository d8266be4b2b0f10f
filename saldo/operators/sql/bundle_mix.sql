SELECT l.tipo_compra, count(c.tipo_compra) AS ventas,
  CAST(coalesce(sum(c.precio_total_venta), 0) AS DECIMAL(18,2)) AS precio_total,
  CAST(coalesce(sum(c.deuda_pendiente), 0) AS DECIMAL(18,2)) AS deuda_total
FROM (VALUES ('departamento solo'), ('depa + estacionamiento'), ('depa + deposito'),
             ('depa + estacionamiento + deposito')) l(tipo_compra)
LEFT JOIN contract_ledger c ON c.tipo_compra = l.tipo_compra
GROUP BY l.tipo_compra
