"""Sinks: processed run folders, versioned table sets, archives and JDBC."""
