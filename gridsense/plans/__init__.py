"""Jobs: each takes a Spark session and the folder holding the input tables, runs its steps
with the operators, and returns its result as a DataFrame."""
