"""End-to-end jobs that read a table folder and write their outputs."""
