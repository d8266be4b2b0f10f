SELECT id_proceso, codigo_proforma, codigo_1, codigo_2, codigo_estacionamiento_proforma,
  precio_estacionamiento_proforma, codigo_deposito_proforma, precio_deposito_proforma, tipo_compra
FROM sale_addons_all
