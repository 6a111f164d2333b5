"""Beat models trained with Spark on the 54 features and small enough to serialize as JSON."""
