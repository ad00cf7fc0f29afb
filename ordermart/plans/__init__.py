"""Plans: the jobs that compose operators into runs over whole datasets."""
