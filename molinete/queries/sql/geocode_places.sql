SELECT provincia, municipio, lat, lon FROM spelled JOIN centroids USING (prov, muni)
