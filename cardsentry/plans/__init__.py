"""End-to-end batch jobs that read tables and write their outputs."""
