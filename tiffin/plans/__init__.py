"""The jobs: each takes a Spark session and a folder of landed tables and returns a DataFrame."""
