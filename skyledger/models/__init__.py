"""Spark MLlib models trained on weather observations."""
