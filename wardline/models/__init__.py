"""Spark MLlib models trained on the admissions history, each evaluated on held-out weeks."""
