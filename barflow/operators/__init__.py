"""DataFrame-to-DataFrame transformations. They take no paths; `barflow.plans` connects them to tables."""
