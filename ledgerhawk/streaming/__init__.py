"""Structured Streaming jobs that consume the payment topic.

They are called like batch jobs. By default, a job processes all available messages, stops, and
returns its output table. Rerunning it with the same ``output_dir`` resumes from its checkpoint.
Use ``StreamOptions`` to read a different topic or to run continuously.
"""
