"""Runnable jobs.

Every public function in these modules is a job: it takes a session and a ``source`` of tables,
and returns its result as a DataFrame. Jobs that write also take a ``target``, which defaults to
a new folder under ``spark.checkpoint.dir``. The CLI exposes each job by its function name,
with its parameters as options.
"""
