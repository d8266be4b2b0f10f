SELECT codigo_unidad, codigo_proforma, fecha_minuta, count(*) OVER (PARTITION BY codigo_unidad) AS contratos,
  row_number() OVER (PARTITION BY codigo_unidad ORDER BY fecha_minuta, codigo_proforma) AS puesto
FROM (
  SELECT regexp_replace(unidad, '^\s+|\s+$', '', 'g') AS codigo_unidad, codigo_proforma, min(fecha_minuta) AS fecha_minuta
  FROM (
    SELECT codigo_proforma, fecha_minuta, unnest(list_append(string_split(coalesce(unidades_adicionales_raw, ''), ','), codigo_unidad)) AS unidad
    FROM closed_sales WHERE estado = 'Activo' AND codigo_proforma IS NOT NULL
  )
  WHERE regexp_replace(unidad, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY ALL
)
QUALIFY contratos > 1
