"""Jobs that write to the warehouse: staging, loads, reporting, the nightly run and catch-up."""
