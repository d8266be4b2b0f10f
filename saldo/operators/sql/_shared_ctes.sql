-- DuckDB definitions shared by the SQL checks of the collection queries.
-- Tables are registered as views under their own names; defaults: cut-off
-- 2022-01-01, no project filter, as-of date today in UTC.
params AS (
  SELECT DATE '2022-01-01' AS cutoff,
         CAST(timezone('UTC', get_current_timestamp()) AS DATE) AS as_of
),
pagos_tagged AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(fecha_pago, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?')
         THEN TRY_CAST(substr(fecha_pago, 1, 10) AS DATE) END AS dia_pago,
    coalesce(regexp_replace(tipo_item, '^\s+|\s+$', '', 'g') = '', true) AS tipo_blank,
    coalesce(regexp_replace(codigo_item, '^\s+|\s+$', '', 'g') = '', true) AS codigo_blank,
    lower(regexp_replace(tipo_item, '^\s+|\s+$', '', 'g')) AS tipo_norm,
    regexp_replace(codigo_item, '^\s+|\s+$', '', 'g') AS codigo_norm
  FROM pagos_recibidos p
),
pagos_leveled AS (
  SELECT *,
    CASE WHEN tipo_blank AND codigo_blank THEN 'contrato'
         WHEN NOT tipo_blank AND NOT codigo_blank THEN 'item'
         ELSE 'ninguno' END AS nivel
  FROM pagos_tagged
),
reservations AS (
  SELECT * FROM procesos
  WHERE lower(nombre) IN ('separación', 'separacion')
    AND tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
),
closed_sales AS (
  SELECT id_proceso, fecha_fin AS fecha_minuta, codigo_proforma, documento_cliente, codigo_unidad,
         codigo_proyecto, usuario_separacion, tipo_unidad_principal, estado,
         codigo_unidades_asignadas AS unidades_adicionales_raw
  FROM procesos
  WHERE lower(nombre) = 'venta'
    AND tipo_unidad_principal IN ('departamento flat', 'departamento duplex')
    AND fecha_fin IS NOT NULL
),
addon_slots AS (
  SELECT *,
    nullif(trim(split_part(unidades_adicionales_raw, ',', 1)), '') AS codigo_1,
    nullif(trim(split_part(unidades_adicionales_raw, ',', 2)), '') AS codigo_2
  FROM closed_sales
),
addon_units AS (
  SELECT s.*,
    lower(u1.tipo_unidad) AS t1, u1.nombre AS n1, u1.precio_venta AS p1,
    lower(u2.tipo_unidad) AS t2, u2.nombre AS n2, u2.precio_venta AS p2
  FROM addon_slots s
  LEFT JOIN unidades u1 ON u1.codigo = s.codigo_1
  LEFT JOIN unidades u2 ON u2.codigo = s.codigo_2
),
addon_flags AS (
  SELECT *,
    coalesce(t1 IN ('estacionamiento simple', 'estacionamiento doble', 'estacionamiento con depósito', 'estacionamiento con deposito'), false) AS pk1,
    coalesce(t2 IN ('estacionamiento simple', 'estacionamiento doble', 'estacionamiento con depósito', 'estacionamiento con deposito'), false) AS pk2,
    coalesce(t1 IN ('depósito', 'deposito'), false) AS st1,
    coalesce(t2 IN ('depósito', 'deposito'), false) AS st2
  FROM addon_units
),
sale_addons_all AS (
  SELECT *,
    coalesce(CASE WHEN pk1 THEN n1 END, CASE WHEN pk2 THEN n2 END) AS codigo_estacionamiento_proforma,
    CAST(coalesce(CASE WHEN pk1 THEN p1 END, CASE WHEN pk2 THEN p2 END) AS DECIMAL(18,2)) AS precio_estacionamiento_proforma,
    coalesce(CASE WHEN st1 THEN n1 END, CASE WHEN st2 THEN n2 END) AS codigo_deposito_proforma,
    CAST(coalesce(CASE WHEN st1 THEN p1 END, CASE WHEN st2 THEN p2 END) AS DECIMAL(18,2)) AS precio_deposito_proforma,
    CASE WHEN (pk1 OR pk2) AND (st1 OR st2) THEN 'depa + estacionamiento + deposito'
         WHEN pk1 OR pk2 THEN 'depa + estacionamiento'
         WHEN st1 OR st2 THEN 'depa + deposito'
         ELSE 'departamento solo' END AS tipo_compra
  FROM addon_flags
),
sales_any_state AS (
  SELECT a.*,
    r.codigo_proforma AS r_codigo, r.precio_venta AS precio_venta_depa_soles, r.fecha_inicio AS fecha_separacion,
    c.documento AS c_documento, c.nombres AS c_nombres, c.apellidos AS c_apellidos, c.medio_captacion,
    m.codigo AS m_codigo, m.nombre AS unidad, m.total_habitaciones AS dorms, m.nombre_proyecto AS m_proyecto,
    pr.codigo AS p_codigo, pr.nombre AS p_nombre
  FROM sale_addons_all a
  LEFT JOIN reservations r ON r.codigo_proforma = a.codigo_proforma
  LEFT JOIN clientes c ON c.documento = a.documento_cliente
  LEFT JOIN unidades m ON m.codigo = a.codigo_unidad
  LEFT JOIN proyectos pr ON pr.codigo = a.codigo_proyecto
  WHERE a.fecha_minuta >= (SELECT cutoff FROM params)
),
sales_wide AS (
  SELECT * FROM sales_any_state WHERE estado = 'Activo'
),
sales_base_wide AS (
  SELECT codigo_proforma, codigo_unidad, documento_cliente,
    coalesce(p_nombre, m_proyecto) AS proyecto,
    usuario_separacion AS asesor,
    c_nombres || ' ' || c_apellidos AS cliente,
    medio_captacion, unidad, CAST(dorms AS INTEGER) AS dorms,
    unidades_adicionales_raw AS unidades_adicionales,
    CAST(precio_venta_depa_soles AS DECIMAL(18,2)) AS precio_venta_depa_soles,
    fecha_separacion, fecha_minuta, 'Minuta' AS estado_minuta,
    codigo_estacionamiento_proforma, precio_estacionamiento_proforma,
    codigo_deposito_proforma, precio_deposito_proforma, tipo_compra,
    CAST(coalesce(precio_venta_depa_soles, 0) + coalesce(precio_estacionamiento_proforma, 0)
         + coalesce(precio_deposito_proforma, 0) AS DECIMAL(18,2)) AS precio_total_venta,
    r_codigo, c_documento, m_codigo, p_codigo
  FROM sales_wide
),
sales_base AS (
  SELECT codigo_proforma, codigo_unidad, documento_cliente, proyecto, asesor, cliente, medio_captacion, unidad,
    dorms, unidades_adicionales, precio_venta_depa_soles, fecha_separacion, fecha_minuta, estado_minuta,
    codigo_estacionamiento_proforma, precio_estacionamiento_proforma, codigo_deposito_proforma,
    precio_deposito_proforma, tipo_compra, precio_total_venta
  FROM sales_base_wide
),
paid_by_contract AS (
  SELECT codigo_proforma,
    CAST(coalesce(sum(monto_pagado), 0) AS DECIMAL(18,2)) AS total_pagado,
    count(monto_pagado) AS n_pagos,
    max(dia_pago) AS fecha_ultimo_pago
  FROM pagos_leveled
  WHERE nivel = 'contrato' AND codigo_proforma IS NOT NULL
  GROUP BY codigo_proforma
),
paid_by_item AS (
  SELECT codigo_proforma, tipo_norm AS tipo_item, codigo_norm AS codigo_item,
    CAST(coalesce(sum(monto_pagado), 0) AS DECIMAL(18,2)) AS total_pagado,
    count(monto_pagado) AS n_pagos,
    max(dia_pago) AS fecha_ultimo_pago
  FROM pagos_leveled
  WHERE nivel = 'item' AND codigo_proforma IS NOT NULL
  GROUP BY ALL
),
ledger_paid AS (
  SELECT s.*,
    CAST(coalesce(p.total_pagado, 0) AS DECIMAL(18,2)) AS total_pagado,
    CAST(coalesce(p.n_pagos, 0) AS BIGINT) AS n_pagos,
    p.fecha_ultimo_pago,
    CAST(greatest(s.precio_total_venta - coalesce(p.total_pagado, 0), 0) AS DECIMAL(18,2)) AS deuda_pendiente
  FROM sales_base s
  LEFT JOIN paid_by_contract p ON p.codigo_proforma = s.codigo_proforma
),
contract_ledger AS (
  SELECT *,
    CASE WHEN precio_total_venta = 0 THEN 0.0
         ELSE CAST(total_pagado AS DOUBLE) / CAST(precio_total_venta AS DOUBLE) END AS avance_pct,
    CASE WHEN deuda_pendiente <= 0 THEN 'sin_deuda'
         WHEN deuda_pendiente <= 5000 THEN 'baja'
         WHEN deuda_pendiente <= 20000 THEN 'media'
         ELSE 'alta' END AS prioridad
  FROM ledger_paid
),
sale_items AS (
  SELECT codigo_proforma, 'departamento' AS tipo_item, codigo_unidad AS codigo_item,
         CAST(coalesce(precio_venta_depa_soles, 0) AS DECIMAL(18,2)) AS precio_item, cliente, proyecto, asesor
  FROM sales_base
  UNION ALL
  SELECT codigo_proforma, 'estacionamiento', codigo_estacionamiento_proforma,
         CAST(coalesce(precio_estacionamiento_proforma, 0) AS DECIMAL(18,2)), cliente, proyecto, asesor
  FROM sales_base
  WHERE NOT coalesce(regexp_replace(codigo_estacionamiento_proforma, '^\s+|\s+$', '', 'g') = '', true)
  UNION ALL
  SELECT codigo_proforma, 'deposito', codigo_deposito_proforma,
         CAST(coalesce(precio_deposito_proforma, 0) AS DECIMAL(18,2)), cliente, proyecto, asesor
  FROM sales_base
  WHERE NOT coalesce(regexp_replace(codigo_deposito_proforma, '^\s+|\s+$', '', 'g') = '', true)
),
item_ledger AS (
  SELECT i.codigo_proforma, i.tipo_item, i.codigo_item, i.precio_item, i.cliente, i.proyecto, i.asesor,
    CAST(coalesce(p.total_pagado, 0) AS DECIMAL(18,2)) AS total_pagado,
    CAST(coalesce(p.n_pagos, 0) AS BIGINT) AS n_pagos,
    p.fecha_ultimo_pago,
    CAST(greatest(i.precio_item - coalesce(p.total_pagado, 0), 0) AS DECIMAL(18,2)) AS deuda_item,
    CASE WHEN i.precio_item = 0 THEN 0.0
         ELSE CAST(coalesce(p.total_pagado, 0) AS DOUBLE) / CAST(i.precio_item AS DOUBLE) END AS avance_item_pct
  FROM sale_items i
  LEFT JOIN paid_by_item p
    ON p.codigo_proforma = i.codigo_proforma AND p.tipo_item = i.tipo_item AND p.codigo_item = i.codigo_item
),
open_receivables AS (
  SELECT c.nombres_cliente AS cliente, u.codigo_proforma AS unidad,
    CASE WHEN u.tipo = 'estacionamiento' THEN 'EST' ELSE 'DEP' END AS tipo_item,
    CAST(sum(q.monto_programado) AS DECIMAL(18,2)) AS total_por_cobrar,
    max(q.fecha_vcto) AS fecha_vencimiento
  FROM cuotas q
  JOIN unidades u ON q.unidad_id = u.id
  JOIN clientes c ON q.cliente_id = c.id
  WHERE q.estado IN ('pendiente', 'por_cobrar')
  GROUP BY ALL
),
paid_by_client_unit AS (
  SELECT cliente, unidad,
    CAST(coalesce(sum(monto), 0) AS DECIMAL(18,2)) AS total_pagado,
    max(fecha_pago) AS ultima_fecha_pago
  FROM pagos_cliente
  WHERE cliente IS NOT NULL AND unidad IS NOT NULL
  GROUP BY ALL
),
balances AS (
  SELECT r.cliente, r.unidad, r.tipo_item, r.total_por_cobrar, r.fecha_vencimiento,
    CAST(coalesce(p.total_pagado, 0) AS DECIMAL(18,2)) AS total_pagado,
    p.ultima_fecha_pago,
    CAST(r.total_por_cobrar - coalesce(p.total_pagado, 0) AS DECIMAL(18,2)) AS saldo_pendiente,
    CAST(CASE WHEN r.fecha_vencimiento IS NULL THEN NULL
              ELSE greatest(date_diff('day', r.fecha_vencimiento, (SELECT as_of FROM params)), 0) END AS INTEGER) AS dias_mora
  FROM open_receivables r
  LEFT JOIN paid_by_client_unit p ON p.cliente = r.cliente AND p.unidad = r.unidad
),
dias AS (
  SELECT id_cuota, dia, sum(monto) OVER (PARTITION BY id_cuota ORDER BY dia) AS total
  FROM (SELECT id_cuota, fecha_abono AS dia, sum(monto) AS monto FROM abonos_cuota
        WHERE id_cuota IS NOT NULL AND fecha_abono IS NOT NULL AND monto IS NOT NULL GROUP BY ALL)
),
solo_uno AS (
  SELECT regla, clave, min(codigo_proforma) AS codigo
  FROM (
    SELECT codigo_proforma, unnest(['codigo', 'unidad', 'documento']) AS regla,
      lower(regexp_replace(unnest([codigo_proforma, codigo_unidad, documento_cliente]), '^\s+|\s+$', '', 'g')) AS clave
    FROM procesos WHERE regexp_replace(codigo_proforma, '^\s+|\s+$', '', 'g') <> ''
  )
  WHERE clave <> '' GROUP BY regla, clave HAVING count(DISTINCT codigo_proforma) = 1
)
