"""Structured Streaming jobs that update tables incrementally as input files arrive.

No job uses a watermark, because late data must never be dropped. The final tables do not depend on
arrival order or micro-batch boundaries, and replaying a batch after a restart is idempotent. Each
job returns its table once it has processed all available input.
"""
