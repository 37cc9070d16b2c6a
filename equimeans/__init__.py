"""Group-fair k-means on Spark: Fair-Lloyd fits, fair objectives, point ingestion and generation."""
