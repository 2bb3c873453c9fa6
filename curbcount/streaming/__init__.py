"""Structured Streaming jobs that incrementally update output tables as files arrive.

Trips may arrive months late, so no job uses a watermark. State is one row per tract and month, or
per day and outcome; only deduplication holds a row per trip of the year, and keeps it on disk.
Each job checkpoints under its output folder, so a restart on the same folder resumes without
losing or duplicating rows.
"""
