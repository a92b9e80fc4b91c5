"""Column-level functions and the catalogue's lookup constants."""
