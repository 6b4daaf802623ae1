"""Storage layer: directories on shared storage and tables with atomic commits."""
