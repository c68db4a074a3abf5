"""Table-building operators: bind periods, write, register, report."""
