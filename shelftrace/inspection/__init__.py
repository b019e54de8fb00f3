"""Table inspection: inventory, profiling, preview, export and ad-hoc SQL."""
