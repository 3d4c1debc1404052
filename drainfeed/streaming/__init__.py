"""Streaming jobs. Each processes all available input and resumes from that point on the next run.

Like the batch jobs, they take `(spark, source, output_dir)`. None uses a watermark, because field work
records and replies must be processed no matter how late they arrive.
"""
