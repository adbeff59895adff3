"""DataFrame-to-DataFrame operators for detection and alert queries."""
