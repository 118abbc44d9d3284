"""Column expressions for names, dates, numbers, JSON bodies, CSV lines and coordinates."""
