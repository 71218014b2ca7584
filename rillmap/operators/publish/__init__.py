"""Transform lineage into tables, properties and entries for publishing to data catalogs."""
