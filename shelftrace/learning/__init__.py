"""Models trained on the snapshot history with Spark ML."""
