"""Writers for Spark datasets, individually named files and updatable tables."""
