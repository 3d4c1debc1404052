"""Batch jobs and reports. Each takes `(spark, source)` and returns a DataFrame.

`source` specifies the input table locations; see `drainfeed.sources.tables.Tables`. Jobs that write output also take
`output_dir`; see `drainfeed.sources.runs.open_run`.
"""
