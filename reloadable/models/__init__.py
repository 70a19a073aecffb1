"""Lightweight models that inform load decisions. Each is fitted with Spark aggregations."""
