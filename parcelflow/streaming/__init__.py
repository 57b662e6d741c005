"""Structured Streaming jobs over the change topic and text folders.

Every job takes a streaming DataFrame (from Kafka or from stored files), a
checkpoint location and an output location, and returns the started
``StreamingQuery``.  The transforms are the batch ones from
``parcelflow.operators``; only state, triggers and sinks are added here.
"""
