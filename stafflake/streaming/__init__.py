"""Structured Streaming jobs that incrementally update tables as files arrive.

Career events can arrive years late, so no job uses a watermark or drops late data. Each job keeps
a checkpoint alongside its output and resumes from it without losing or duplicating rows.

With ``every=None``, a job processes all available data and stops. With a trigger interval such as
``"5 minutes"``, it keeps running.
"""
