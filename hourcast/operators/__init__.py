"""DataFrame-to-DataFrame transformations, independent of storage paths. I/O is handled by `hourcast.jobs`."""
