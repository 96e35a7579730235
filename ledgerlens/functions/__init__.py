"""Named business definitions as Spark Column expressions."""
