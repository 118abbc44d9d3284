SELECT provincia, municipio, lat, lon FROM capital_points
