"""Jobs that read the application tables, run the operators and write their outputs."""
