"""Structured Streaming upkeep of the merged incident table and of counts over it, fed by
the two extracts as file streams (see :mod:`blotter.streaming.incidents`)."""
