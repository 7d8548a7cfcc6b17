"""Table-level reports and file-writing jobs.

``reports`` holds one function per report, each taking a session and the
folder that holds the Parquet tables and returning a lazy DataFrame.
``jobs`` holds the runs that write CSV and GeoJSON outputs, and ``files``
the reports that run a job and read its output back. ``sql/`` holds SQL
statements of what many reports return, loaded through ``oracle``.
"""
