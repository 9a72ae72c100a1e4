"""The models, as pure DataFrame -> DataFrame functions, in build order:
report extraction, staging, star schema, marts, dashboard queries, data
checks and publishing."""
