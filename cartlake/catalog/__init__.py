"""Product table updates and recovery from bad writes."""
