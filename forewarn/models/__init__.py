"""Incident classifiers, trained with Spark ML and stored as plain parameter arrays that any job can score with."""
