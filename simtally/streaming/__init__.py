"""Streaming jobs that incrementally update output tables as files arrive.

Each job is called like a batch job: it processes the files added since its last run with the same
``output`` and returns the output table. No watermarks are set, so late data is never dropped.
Aggregates keyed by date or hour use Spark's state store. For jobs keyed by SIM card, the state
would be as large as the result, so the output table itself serves as the state.
"""
