"""Built-in queries, each taking a Spark session and the directory containing the input tables.

They run the library's analyses and jobs with their default settings. Streaming jobs process all
available data in the stored table and then stop. Any output is written to a new directory under
`spark.checkpoint.dir`; to choose the location or keep a job running, call the job directly.
"""
