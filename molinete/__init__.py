"""Enrich daily public-transport ridership with places, weather and holidays, and analyse it."""
