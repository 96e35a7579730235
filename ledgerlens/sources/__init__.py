"""Reading the six operational tables with declared schemas."""
