"""Structured Streaming versions of the reports: keyed running aggregates in
the state store, an update log per aggregate, and the batch finishing step
applied to the current rows."""
