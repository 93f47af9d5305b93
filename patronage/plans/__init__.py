"""Whole jobs: each ``run_*`` function takes a Spark session and the folder of
input tables and returns the job's result as a DataFrame."""
