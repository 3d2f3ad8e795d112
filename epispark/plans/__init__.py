"""Surveillance jobs composed from the operators."""

import datetime as dt

# Run stamp used when a caller does not pass one; fixed so that reruns of a
# job produce identical ledgers and audit rows.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
