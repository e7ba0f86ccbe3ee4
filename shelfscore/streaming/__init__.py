"""Structured Streaming jobs that update results incrementally as files arrive.

Each call processes the available files, stops, and returns the stored result. Checkpoints and state
are kept in ``result_dir``, so a rerun with the same directory processes only new files, even after
a crash. Without it, a job starts from scratch. ``files_per_batch`` limits the micro-batch size.

No job uses a watermark, so late data is never dropped.
"""
