"""Migration planning from the catalog, before any data is copied: names, types, order and effort."""
