SELECT l.tramo, count(b.tramo) AS filas,
  CAST(coalesce(sum(b.total_por_cobrar), 0) AS DECIMAL(18,2)) AS por_cobrar,
  CAST(coalesce(sum(b.saldo_pendiente), 0) AS DECIMAL(18,2)) AS saldo
FROM (VALUES ('al_dia'), ('1-30'), ('31-60'), ('61-90'), ('91+'), ('sin_vencimiento')) l(tramo)
LEFT JOIN (
  SELECT *, CASE WHEN dias_mora IS NULL THEN 'sin_vencimiento' WHEN dias_mora <= 0 THEN 'al_dia'
                 WHEN dias_mora <= 30 THEN '1-30' WHEN dias_mora <= 60 THEN '31-60'
                 WHEN dias_mora <= 90 THEN '61-90' ELSE '91+' END AS tramo
  FROM balances
) b ON b.tramo = l.tramo
GROUP BY l.tramo
