"""Input tables with declared schemas, and snapshot storage."""

from alertscope.sources.schemas import TABLE_SCHEMAS
from alertscope.sources.tables import MonitoringInputs, load_inputs, read_table

__all__ = ["TABLE_SCHEMAS", "MonitoringInputs", "load_inputs", "read_table"]
