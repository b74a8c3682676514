"""Structured Streaming versions of the jobs.

Each query produces the same result regardless of arrival order or micro-batch boundaries, and can
be restarted from its checkpoint. Loads and versions can arrive years late, so none use watermarks.
"""
