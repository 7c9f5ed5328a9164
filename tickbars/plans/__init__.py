"""Named jobs over a folder of tables: each takes a session and the folder
and returns the job's result as a DataFrame."""
