SELECT day AS fecha, tipo, nombre FROM holiday_records h LEFT JOIN dates ON text = h.fecha
