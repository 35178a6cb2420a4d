"""Training-data operators: clean, deduplicate, measure and pack text corpora with Spark."""
