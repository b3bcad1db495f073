"""Streaming and incremental versions of the jobs.

* ``text``: raw export text files landing in a folder are numbered per
  micro-batch and appended to a Parquet line table.
* ``jobs``: Structured Streaming queries read line tables as they land
  (``sources.line_stream``), keep their state in Spark's checkpointed state
  store and write each micro-batch to a stored table.  Restarting from the
  same checkpoint neither loses nor repeats a line.
* ``incremental``: batch jobs merge whole delivered files, batch by batch in
  arrival order, into stored tables and record which files they merged, so a
  stopped run resumes where it stopped.
"""
