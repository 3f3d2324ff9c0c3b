"""DataFrame transformations for each medallion layer. This package does not read or write tables."""
