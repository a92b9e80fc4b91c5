"""Reading and writing the catalogue's layers."""
