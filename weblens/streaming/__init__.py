"""Structured Streaming versions of the reports, the quarantine, the ingest and the visits.

Log rows arrive as files in a landing folder (same columns as the log table), in
arrival order. ``lines.ChosenLines`` tells, for every micro-batch, which lines are new
and which copies of a line are replaced by a better one; each job adds the new ones to
its stored tables and takes the replaced ones back. All tables keep one folder for each
micro-batch. A batch replayed after a stop rewrites its own folder, so nothing counts twice.
"""
