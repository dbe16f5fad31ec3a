"""Structured Streaming jobs over the capture feed and the request log.

Every job has the signature ``job(spark, data_dir, out_dir=None, pace=AVAILABLE_NOW)``. By default it processes
all available files, stops and returns its output table. When called again with the same ``out_dir``, it
resumes from its checkpoint.
"""
