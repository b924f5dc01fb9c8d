"""Readers, writers and stored tables. Invalid input is quarantined with a rejection reason and never fails a job."""
