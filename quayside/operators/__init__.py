"""DataFrame transformations shared by the live jobs, the backfill and the audits."""
