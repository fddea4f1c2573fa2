"""DataFrame operators: extraction, stock resolution, reports, history, health and catalog."""
