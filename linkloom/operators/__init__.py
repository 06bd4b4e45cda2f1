"""Transformations from page records to graphs, ranks and reports. None of them publishes output."""
