"""Writers for the warehouse, the quarantine and the archive. A failed write always raises."""
