"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes all new files and returns its table. When restarted with the same `output_dir`,
it resumes from its checkpoint. No job sets a watermark: late rows are never dropped, so results
do not depend on arrival order, batch sizes or restarts.
"""
