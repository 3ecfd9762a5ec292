"""Streaming jobs that incrementally update tables as sales files arrive.

Each run processes all available files and exits; the next run with the same ``out_dir`` resumes from the
checkpoint. Sales may be restated years later, so there is no watermark and late rows are never dropped.
Every write is an idempotent upsert of absolute values, so replaying a batch after a restart is safe.
"""
