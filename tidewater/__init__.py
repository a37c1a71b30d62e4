"""tidewater: Spark jobs for keyed streams of nested JSON user profiles.

The package turns landed API responses into keyed topic messages, parses
message values against a declared schema, flattens and archives them, and
keeps per-group summaries, in batch and in Structured Streaming alike.
"""

__version__ = "0.1.0"
