"""Structured Streaming jobs: exports arrive as files and the audit, the cleaned parent
table and the landed table are kept current.  Every job keeps its progress in a
checkpoint folder and writes append-only change logs, so a restart resumes where the last
committed micro-batch ended and a replayed batch changes nothing."""
