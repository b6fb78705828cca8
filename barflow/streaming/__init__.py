"""Structured Streaming jobs.

Each job owns one `output` directory for its checkpoint, state and tables. Progress is committed only after a
micro-batch has been written, and micro-batch writes are idempotent, so a restart neither loses nor duplicates rows.
No job uses a watermark: a feed may deliver rows days late, and results must not depend on micro-batch boundaries.
"""
