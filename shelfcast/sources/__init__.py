"""Input readers and utilities for persisting results to the cluster's shared storage."""
