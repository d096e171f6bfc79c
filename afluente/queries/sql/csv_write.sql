SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM price_adjustments
