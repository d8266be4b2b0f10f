SELECT codigo_proforma, codigo_unidad, tipo_compra, precio_total_venta, suma_items,
  CAST(precio_total_venta - suma_items AS DECIMAL(18,2)) AS diferencia
FROM (
  SELECT *, CAST(coalesce(precio_venta_depa_soles, 0)
    + CASE WHEN NOT coalesce(regexp_replace(codigo_estacionamiento_proforma, '^\s+|\s+$', '', 'g') = '', true)
           THEN coalesce(precio_estacionamiento_proforma, 0) ELSE 0 END
    + CASE WHEN NOT coalesce(regexp_replace(codigo_deposito_proforma, '^\s+|\s+$', '', 'g') = '', true)
           THEN coalesce(precio_deposito_proforma, 0) ELSE 0 END AS DECIMAL(18,2)) AS suma_items
  FROM sales_base
) WHERE suma_items <> precio_total_venta
