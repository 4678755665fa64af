"""Source schemas, readers, the warehouse store and exports."""
