"""Models trained with Spark ML on the delivered data."""
