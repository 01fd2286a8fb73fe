"""Structured Streaming jobs.

No job uses a watermark, because the faster log or a single future-dated row could close windows
that are still receiving data. Instead, jobs keep state in date-partitioned tables (``state.py``),
read only the state a batch affects, and recompute any result changed by late-arriving data. Every
update is idempotent when replayed with the same batch.
"""
