SELECT codigo_proforma, count(*) AS reservas,
  CAST(min(precio_venta) AS DECIMAL(18,2)) AS precio_min, CAST(max(precio_venta) AS DECIMAL(18,2)) AS precio_max,
  min(fecha_inicio) AS primera, max(fecha_inicio) AS ultima
FROM reservations WHERE codigo_proforma IS NOT NULL GROUP BY codigo_proforma HAVING count(*) >= 2
