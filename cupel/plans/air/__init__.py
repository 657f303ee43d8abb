"""Air-quality jobs that load the measurement feed into a star schema and relate it to weather."""
