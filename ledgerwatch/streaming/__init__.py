"""Structured Streaming versions of the posting rollup and the detector."""
