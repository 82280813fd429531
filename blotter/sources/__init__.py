"""Reading raw inputs, typing them and storing tables."""
from blotter.sources.readers import RawTables, conform_positional, read_incident_csv
from blotter.sources.sinks import write_new_table, write_table_once

__all__ = [
    
     "RawTables", "conform_positional",
    "read_incident_csv", "write_new_table", "write_table_once",
]
