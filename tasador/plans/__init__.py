"""End-to-end jobs. Each ``run_*`` function takes a Spark session and the
folder holding the source tables, and returns its result as a DataFrame."""
