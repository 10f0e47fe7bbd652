"""Structured Streaming jobs that keep monthly counts current while records arrive.

Rows may arrive months or years after their date, so no watermark is set and no row is
ever dropped for being late: each aggregate keeps one state row per group (a bounded
set: description or area times month), and a late row updates its own month. Every
job writes its current result as a table after each micro-batch; the checkpoint folder
holds offsets and state, so a restart resumes where the last committed batch ended and
each row counts exactly once.
"""
