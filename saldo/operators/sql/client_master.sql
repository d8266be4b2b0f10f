, limpios AS (
  SELECT id, nullif(lower(regexp_replace(documento, '^\s+|\s+$', '', 'g')), '') AS doc,
    nullif(lower(regexp_replace(nombres, '^\s+|\s+$', '', 'g')), '') AS nom, nullif(lower(regexp_replace(apellidos, '^\s+|\s+$', '', 'g')), '') AS ape
  FROM clientes
), personas AS (
  SELECT id, doc, coalesce(doc, (SELECT min(o.doc) FROM limpios o WHERE o.nom = c.nom AND o.ape = c.ape HAVING count(DISTINCT o.doc) = 1)) AS persona
  FROM limpios c
)
SELECT id, min(id) OVER (PARTITION BY coalesce(persona, 'sin ' || id)) AS id_maestro, count(*) OVER (PARTITION BY coalesce(persona, 'sin ' || id)) AS registros,
  CASE WHEN doc IS NOT NULL THEN 'documento' WHEN persona IS NOT NULL THEN 'nombre' ELSE 'ninguna' END AS regla
FROM personas
