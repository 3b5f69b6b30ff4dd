"""End-to-end jobs: loads into the raw zone, refreshes of the derived zones and
incremental maintenance of the aggregate."""
