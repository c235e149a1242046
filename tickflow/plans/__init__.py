"""Jobs: compositions of operators that read the input tables and write datasets.

Every ``run_*`` function takes a Spark session and the folder holding the
input tables, works in a fresh folder under the session's checkpoint root,
and returns the job's result as a DataFrame.
"""
