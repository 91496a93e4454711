"""Generic DataFrame operators used to build the jobs. They contain no ticket or match business logic."""
