"""Readers and writers: input tables, the partitioned raw store, the city
lookup file, landed report payloads and the published model datasets."""
