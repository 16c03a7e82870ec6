"""Table scans, declared schemas, versioned snapshots and the shared workspace."""
