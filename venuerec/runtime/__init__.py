"""Runtime utilities: session configuration, scratch space, file system access, size estimates and concurrency."""
