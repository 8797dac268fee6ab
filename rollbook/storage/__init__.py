"""File system utilities and scratch space on the cluster's shared storage."""
