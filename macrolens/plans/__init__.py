"""Analysis jobs: each public function reads the stored tables under a root
folder and returns one result DataFrame.  Module-level ``*_SQL`` constants
restate a job's result in plain SQL over the same tables, for testing."""
