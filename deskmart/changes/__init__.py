"""Change data capture (CDC) jobs on the daily extracts: incremental updates and the history that full reloads lose."""
