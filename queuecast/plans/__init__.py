"""Multi-step jobs: merging the feed into the ticket history, writing report tables, the nightly refresh."""
