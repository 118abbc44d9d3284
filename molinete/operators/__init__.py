"""DataFrame transformations that clean, match, join and validate the data."""
