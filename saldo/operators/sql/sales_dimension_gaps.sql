SELECT count(*) AS filas,
  count_if(r_codigo IS NULL) AS sin_reserva, count_if(c_documento IS NULL) AS sin_cliente,
  count_if(m_codigo IS NULL) AS sin_unidad, count_if(p_codigo IS NULL) AS sin_proyecto,
  count_if(precio_total_venta = 0) AS sin_precio
FROM sales_base_wide
