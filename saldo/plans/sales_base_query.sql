-- Sales base: one priced, classified row per active signed apartment sale and
-- matching reservation.  Named parameters: :cutoff (date), :project (text or NULL).
-- Tables: procesos, clientes, unidades, proyectos.
WITH reservas AS (
  SELECT codigo_proforma, precio_venta, fecha_inicio
  FROM procesos
  WHERE lower(nombre) IN ('separación', 'separacion')
    AND tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
),
ventas AS (
  SELECT id_proceso, fecha_fin AS fecha_minuta, codigo_proforma, documento_cliente, codigo_unidad,
         codigo_proyecto, usuario_separacion, estado, codigo_unidades_asignadas,
         nullif(trim(split_part(codigo_unidades_asignadas, ',', 1)), '') AS codigo_1,
         nullif(trim(split_part(codigo_unidades_asignadas, ',', 2)), '') AS codigo_2
  FROM procesos
  WHERE lower(nombre) = 'venta'
    AND tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
    AND fecha_fin IS NOT NULL
    AND estado = 'Activo'
    AND fecha_fin >= :cutoff
),
adicionales AS (
  SELECT v.*,
    coalesce(lower(u1.tipo_unidad) IN ('estacionamiento simple', 'estacionamiento doble',
      'estacionamiento con depósito', 'estacionamiento con deposito'), false) AS est_1,
    coalesce(lower(u2.tipo_unidad) IN ('estacionamiento simple', 'estacionamiento doble',
      'estacionamiento con depósito', 'estacionamiento con deposito'), false) AS est_2,
    coalesce(lower(u1.tipo_unidad) IN ('depósito', 'deposito'), false) AS dep_1,
    coalesce(lower(u2.tipo_unidad) IN ('depósito', 'deposito'), false) AS dep_2,
    u1.nombre AS nombre_1, u1.precio_venta AS precio_1,
    u2.nombre AS nombre_2, u2.precio_venta AS precio_2
  FROM ventas v
  LEFT JOIN unidades u1 ON u1.codigo = v.codigo_1
  LEFT JOIN unidades u2 ON u2.codigo = v.codigo_2
),
base AS (
  SELECT a.codigo_proforma, a.codigo_unidad, a.documento_cliente,
    coalesce(pr.nombre, m.nombre_proyecto) AS proyecto,
    a.usuario_separacion AS asesor,
    c.nombres || ' ' || c.apellidos AS cliente,
    c.medio_captacion,
    m.nombre AS unidad,
    CAST(m.total_habitaciones AS INT) AS dorms,
    a.codigo_unidades_asignadas AS unidades_adicionales,
    CAST(r.precio_venta AS DECIMAL(18,2)) AS precio_venta_depa_soles,
    r.fecha_inicio AS fecha_separacion,
    a.fecha_minuta,
    'Minuta' AS estado_minuta,
    coalesce(CASE WHEN a.est_1 THEN a.nombre_1 END, CASE WHEN a.est_2 THEN a.nombre_2 END) AS codigo_estacionamiento_proforma,
    CAST(coalesce(CASE WHEN a.est_1 THEN a.precio_1 END, CASE WHEN a.est_2 THEN a.precio_2 END) AS DECIMAL(18,2)) AS precio_estacionamiento_proforma,
    coalesce(CASE WHEN a.dep_1 THEN a.nombre_1 END, CASE WHEN a.dep_2 THEN a.nombre_2 END) AS codigo_deposito_proforma,
    CAST(coalesce(CASE WHEN a.dep_1 THEN a.precio_1 END, CASE WHEN a.dep_2 THEN a.precio_2 END) AS DECIMAL(18,2)) AS precio_deposito_proforma,
    CASE WHEN (a.est_1 OR a.est_2) AND (a.dep_1 OR a.dep_2) THEN 'depa + estacionamiento + deposito'
         WHEN a.est_1 OR a.est_2 THEN 'depa + estacionamiento'
         WHEN a.dep_1 OR a.dep_2 THEN 'depa + deposito'
         ELSE 'departamento solo' END AS tipo_compra
  FROM adicionales a
  LEFT JOIN reservas r ON r.codigo_proforma = a.codigo_proforma
  LEFT JOIN clientes c ON c.documento = a.documento_cliente
  LEFT JOIN unidades m ON m.codigo = a.codigo_unidad
  LEFT JOIN proyectos pr ON pr.codigo = a.codigo_proyecto
)
SELECT *,
  CAST(coalesce(precio_venta_depa_soles, 0) + coalesce(precio_estacionamiento_proforma, 0)
       + coalesce(precio_deposito_proforma, 0) AS DECIMAL(18,2)) AS precio_total_venta
FROM base
WHERE :project IS NULL OR proyecto = :project
ORDER BY fecha_minuta ASC NULLS LAST, codigo_proforma ASC NULLS LAST, codigo_unidad ASC NULLS LAST
