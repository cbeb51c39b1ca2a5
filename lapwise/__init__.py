"""Lap-timing analytics and race prediction on Apache Spark."""
