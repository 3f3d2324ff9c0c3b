"""Reports and models over landing lines and silver records, implemented as DataFrame transformations."""
