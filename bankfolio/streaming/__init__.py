"""Structured Streaming jobs that incrementally update tables as changes and files arrive.

Each `*_writer` function defines a streaming query over any source and leaves the trigger to the
caller. The corresponding job processes all available warehouse data and returns the stored result.
Rerunning a job with the same `store_dir` resumes from its checkpoint.
"""
