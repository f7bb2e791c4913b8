"""Writers: versioned keyed tables, the partitioned warehouse table and JSON message folders."""
