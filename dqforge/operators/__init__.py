"""DataFrame-to-DataFrame building blocks: key slices, defects, generators, profiles, checks, audits."""
