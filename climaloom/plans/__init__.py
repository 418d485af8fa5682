"""Spark execution helpers shared by the operators: skew handling, lineage, graph algorithms and normal equations."""
