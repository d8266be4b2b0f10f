SELECT codigo_proforma, codigo_unidad, cliente, precio_total_venta, total_pagado,
  CAST(total_pagado - precio_total_venta AS DECIMAL(18,2)) AS exceso
FROM contract_ledger WHERE total_pagado > precio_total_venta
