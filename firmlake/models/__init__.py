"""Spark ML models for imputing missing registry values and segmenting companies."""
