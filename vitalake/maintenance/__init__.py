"""Ad hoc table maintenance: backfills, deduplication, exports and setup checks."""
