"""Table-level operators: building blocks and the warehouse stages."""
