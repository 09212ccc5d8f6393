"""Iterative training. Spark runs the passes over the data; the steps in between use only model-sized aggregates."""
