"""End-to-end jobs: the audited daily collections run, snapshots and histories."""
