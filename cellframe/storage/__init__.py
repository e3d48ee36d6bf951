"""Storage layer: cell tables and batch tables in the catalog, staged files and external connectors."""
