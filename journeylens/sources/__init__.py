"""Feed schemas, CSV readers and the output tables that the jobs write."""
