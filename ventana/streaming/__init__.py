"""Structured Streaming jobs that keep ledger reports current as rows arrive.

Each job reads a table folder's ``invoice_ledger`` (or ``csv_uploads``) with the
file stream source, keeps its progress and operator state in a checkpoint under
the shared work folder, and publishes its result table after every micro-batch.
A stopped job restarted on the same checkpoint resumes after the last committed
batch; results written per batch are keyed by batch id, so a replayed batch
overwrites its own output instead of counting twice.
"""
